-- uses: listed_codes
WITH RECURSIVE link AS (
    SELECT DISTINCT one.code AS plmn, other.code AS reached
    FROM listed_codes AS one JOIN listed_codes AS other USING (row_id)
    WHERE one.code <> '' AND other.code <> ''
),
reach AS (
    FROM link
    UNION
    SELECT reach.plmn, link.reached FROM reach JOIN link ON link.plmn = reach.reached
)
SELECT plmn, min(reached) AS group_code, count(*) AS group_size FROM reach GROUP BY plmn
