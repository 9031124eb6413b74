SELECT file_id, path,
  list_filter(['TELF_CLIENTE', 'FECHA', 'HORA'], lambda x: NOT list_contains(coalesce(names, []), x)) AS missing_required,
  list_distinct_ordered AS unknown,
  list_sort(list_distinct(list_filter(coalesce(names, []), lambda x: len(list_filter(names, lambda y: y = x)) > 1))) AS collisions,
  has_bom,
  len(list_filter(['TELF_CLIENTE', 'FECHA', 'HORA'], lambda x: NOT list_contains(coalesce(names, []), x))) = 0
    AND len(list_filter(coalesce(names, []), lambda x: len(list_filter(names, lambda y: y = x)) > 1)) = 0 AS ok
FROM (
  SELECT *, list_filter(list_filter(coalesce(names, []),
              lambda x: NOT list_contains(['TELF_CLIENTE','FECHA','HORA','CLIENTE','NOMBRE_CLIENTE','RUC_ENTIDAD','RUC',
                                      'ENTIDAD','CANAL','ESTADO','USUARIO','EJECUTIVO','COD_PDV','MONTO_OPERADOR',
                                      'MONTO_RP','MONTO_RETAIL','MONTO_TOTAL','TOTAL','OBSERVACION'], x)),
              lambda x, i: NOT list_contains(list_slice(list_filter(coalesce(names, []),
                  lambda y: NOT list_contains(['TELF_CLIENTE','FECHA','HORA','CLIENTE','NOMBRE_CLIENTE','RUC_ENTIDAD','RUC',
                                      'ENTIDAD','CANAL','ESTADO','USUARIO','EJECUTIVO','COD_PDV','MONTO_OPERADOR',
                                      'MONTO_RP','MONTO_RETAIL','MONTO_TOTAL','TOTAL','OBSERVACION'], y)), 1, i - 1), x))
         AS list_distinct_ordered
  FROM cat
)
