-- The lookup once every view has been taken in.
-- uses: brand_category_lookup
SELECT brand, category, last_viewed FROM brand_category_lookup
