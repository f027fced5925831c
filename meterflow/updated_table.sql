-- The stored rollup table with the rows that a backfill appends.
SELECT * FROM (${stored}) s UNION ALL BY NAME SELECT * FROM (${added}) a
