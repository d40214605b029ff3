SELECT now.ref_year, now.category, now.rank_no, now.entity_code, now.qty,
       100 * now.qty::DOUBLE / now.market_qty AS pct, earlier.rank_no AS previous_rank
FROM ranked_places now
LEFT JOIN ranked_places earlier
    ON earlier.ref_year = now.ref_year - 1
   AND earlier.category = now.category
   AND earlier.entity_code = now.entity_code
WHERE now.rank_no <= 15
