SELECT id_tiempo, fecha, year(fecha) AS anio, month(fecha) AS mes, day(fecha) AS dia
FROM fresh_dates
