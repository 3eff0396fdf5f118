"""Reference SQL (DuckDB dialect) for the land-use jobs in :mod:`smogline.plans.landuse`."""

_IS_LANDUSE = "coalesce(list_contains(map_keys(tags), 'landuse'), false)"

LANDUSE_WAYS_SQL = f"""
SELECT id, tags['landuse'] AS landuse, tags, node_refs FROM map_elements
WHERE type = 'way' AND {_IS_LANDUSE}"""

LANDUSE_RELATIONS_SQL = f"""
SELECT id, tags['landuse'] AS landuse, tags, members FROM map_elements
WHERE type = 'relation' AND {_IS_LANDUSE}"""

LANDUSE_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE type = 'way' AND {_IS_LANDUSE}) AS ways,
       count(*) FILTER (WHERE type = 'relation' AND {_IS_LANDUSE}) AS relations,
       count(*) FILTER (WHERE type IN ('way', 'relation') AND {_IS_LANDUSE}) AS total
FROM map_elements"""
