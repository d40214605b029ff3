-- The ten largest categories of each scope.
SELECT scope, category, qty,
       row_number() OVER (PARTITION BY scope ORDER BY qty DESC, category)::INT AS rank_no
FROM category_scopes
QUALIFY rank_no <= 10
