SELECT src_id, numero_otm, fecha_inicio, place - 1 AS reschedule_no FROM ${reschedule_rows}
