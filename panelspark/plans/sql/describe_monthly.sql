SELECT count(*) AS months, avg(qty) AS mean_qty, stddev_samp(qty) AS std_qty, min(qty) AS min_qty,
       quantile_cont(qty, 0.25) AS p25, quantile_cont(qty, 0.5) AS p50,
       quantile_cont(qty, 0.75) AS p75, max(qty) AS max_qty
FROM (SELECT qty_total::DOUBLE AS qty FROM month_totals)
