WITH prices AS (
    SELECT price, count(*) OVER () AS n, min(price) OVER () AS lowest, max(price) OVER () AS highest,
           quantile_cont(price, 0.75) OVER () - quantile_cont(price, 0.25) OVER () AS iqr
    FROM shop_orders JOIN order_items USING (order_id)
    WHERE isfinite(price)
), ranged AS (
    SELECT price, lowest - if(lowest = highest, 0.5, 0) AS lo, highest + if(lowest = highest, 0.5, 0) AS hi,
           if(lowest = highest, 1,
              ceil(greatest(log2(n) + 1, (highest - lowest) * cbrt(n) / (2 * nullif(iqr, 0)))))::BIGINT AS k
    FROM prices
), counts AS (
    SELECT least(floor((price - lo) * k / (hi - lo)), k - 1)::BIGINT AS bin, k, lo, hi, count(*) AS n_prices
    FROM ranged GROUP BY ALL
)
SELECT bin, k AS n_bins, lo + bin * (hi - lo) / k AS lower_edge, lo + (bin + 1) * (hi - lo) / k AS upper_edge, n_prices
FROM counts
