-- The stored catalogue, unchanged.
SELECT * FROM products
