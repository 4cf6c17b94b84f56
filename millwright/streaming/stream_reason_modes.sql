SELECT * FROM ${reason_modes}
