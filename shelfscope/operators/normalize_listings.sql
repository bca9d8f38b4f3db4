-- Delivered rows on the common record; a NULL currency becomes USD.
SELECT arrival_seq, run_id, source, title, platform, category, price, COALESCE(currency, 'USD') AS currency,
       sales_count, rating, review_count, seller_info, product_url, image_urls, description, tags
FROM listings
