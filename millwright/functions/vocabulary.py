"""Default maintenance workshop vocabularies, in normalized form."""

from types import MappingProxyType

# Workshop abbreviations and their expansions.
ABBREVIATIONS = MappingProxyType(
    {
        "camb": "cambio",
        "comb": "combustible",
        "equip": "equipo",
        "fabr": "fabricacion",
        "filt": "filtro",
        "flex": "flexible",
        "hrs": "horas",
        "inst": "instalacion",
        "lubr": "lubricante",
        "mant": "mantenimiento",
        "mtto": "mantenimiento",
        "rep": "reparacion",
        "serv": "servicio",
        "sist": "sistema",
        "trasl": "traslado",
    }
)

# Controlled vocabulary of purchase reasons.
REASON_TERMS = tuple("""
    ajuste calibracion cambio certificacion compra cotizacion desmontaje diagnostico evaluacion fabricacion
    inspeccion instalacion lavado limpieza mantenimiento montaje pintura prueba reemplazo reparacion revision
    servicio soldadura traslado
    """.split())

# Controlled vocabulary of purchased items.
ITEM_TERMS = tuple("""
    abrazadera aceite acumulador adaptador alambre alternador amortiguador arandela barra bateria biela bomba
    broca buje bulon cabina cadena carburador casquillo caudalimetro chaveta cilindro clutch cojinete
    combustible componente compresor condensador conexion contactor corona correa cubierta damper diferencial
    disco eje electrodo embrague empaque engrane esmeril espaciador evaporador filtro flexible freno fuelle
    fusible guardapolvo indicador interruptor inyector junta kit lamina llave lubricante manguera manometro
    medidor motor neumatico oruga pasador perno pinon piston placa polea protector radiador receptor relay
    repuesto resorte retenedor retenes rodamiento rodillo sello sensor sistema soldador suspension switch
    tacometro tapa tensor termometro tornillo transmision transmisor tuerca turbo valvula varilla vastago
    ventilador vidrio volante zapata
    """.split())

# Shorter terms are too ambiguous to use as standardized values.
MIN_TERM_LENGTH = 3
