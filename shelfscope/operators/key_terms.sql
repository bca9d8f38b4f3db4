-- First five title words of three or more ASCII letters (whole tokens between non-word characters), minus stop words.
SELECT id, COALESCE(list_filter(regexp_split_to_array(lower(title), '[^\pL\pN_]+'), lambda t: regexp_full_match(t, '[a-z]{3,}') AND NOT list_contains(['the', 'a', 'an', 'and', 'or', 'but', 'in', 'on', 'at', 'to', 'for', 'of', 'with', 'by', 'new', 'used'], t))[1:5], []) AS terms FROM products
