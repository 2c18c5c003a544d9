-- The whole registry, unfiltered.
SELECT * FROM taxpayer_registry
