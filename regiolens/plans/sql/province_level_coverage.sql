SELECT province,
       CAST(sum(kindergartens) AS BIGINT) AS kindergartens, CAST(sum(kindergarten_pop) AS BIGINT) AS kindergarten_pop,
       CAST(sum(primaries) AS BIGINT) AS primaries, CAST(sum(primary_pop) AS BIGINT) AS primary_pop,
       CAST(sum(secondaries) AS BIGINT) AS secondaries, CAST(sum(secondary_pop) AS BIGINT) AS secondary_pop,
       CASE WHEN sum(kindergarten_pop) = 0 THEN NULL ELSE CAST(sum(kindergartens) AS DOUBLE) * 1000.0 / CAST(sum(kindergarten_pop) AS DOUBLE) END AS kindergartens_per_1000,
       CASE WHEN sum(primary_pop) = 0 THEN NULL ELSE CAST(sum(primaries) AS DOUBLE) * 1000.0 / CAST(sum(primary_pop) AS DOUBLE) END AS primaries_per_1000,
       CASE WHEN sum(secondary_pop) = 0 THEN NULL ELSE CAST(sum(secondaries) AS DOUBLE) * 1000.0 / CAST(sum(secondary_pop) AS DOUBLE) END AS secondaries_per_1000
FROM @query(levels_vs_population) AS t GROUP BY province
