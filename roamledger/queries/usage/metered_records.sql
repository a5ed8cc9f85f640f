-- Usage records with their byte counts as numbers and their traffic in GB.
SELECT *, (bytes[1] + bytes[2]) / 1073741824 AS gb
FROM (
    SELECT *,
        [
            CASE WHEN regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                      AND isfinite(try_cast(text AS DOUBLE))
                 THEN try_cast(text AS DOUBLE) END
            FOR text IN [up_flux, down_flux]
        ] AS bytes
    FROM usage_records
)
