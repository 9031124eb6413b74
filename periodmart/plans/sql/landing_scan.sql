SELECT path, line_no, period AS _period, delivery, TELF_CLIENTE, FECHA, HORA, CLIENTE, NOMBRE_CLIENTE,
       RUC_ENTIDAD, RUC, ENTIDAD, CANAL, ESTADO, USUARIO, EJECUTIVO, COD_PDV, MONTO_OPERADOR, MONTO_RP,
       MONTO_RETAIL, MONTO_TOTAL, TOTAL, OBSERVACION
FROM fields
