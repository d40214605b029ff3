SELECT *
FROM category_scopes
