"""DuckDB SQL reference implementation of the vector slot summary job, used to verify it in tests."""

USABLE_VECTORS = """
SELECT * FROM case_vectors
WHERE len(features) = 100 AND len(list_filter(features, lambda x: isfinite(x))) = 100"""

VECTOR_SLOT_SUMMARY = f"""
SELECT split, slot,
       count(*) - count(value) AS n_missing,
       count(value) AS n_values,
       min(value) AS min_value,
       max(value) AS max_value,
       avg(value) AS mean_value,
       stddev_samp(value) AS sd_value
FROM (
    SELECT split, CAST(unnest(range(100)) AS INT) AS slot, nullif(unnest(features), -999) AS value
    FROM ({USABLE_VECTORS})
)
GROUP BY split, slot"""
