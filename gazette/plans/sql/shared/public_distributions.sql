-- One row per distribution of a public entry, with its stored place.
-- uses: public_entries
SELECT *, unnest(distributions) AS d, generate_subscripts(distributions, 1) AS place FROM public_entries
