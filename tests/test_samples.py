"""Samples of exact size that depend only on the seed and the rows."""

from quarry.plans import terrain
from quarry.sources.tables import table_path


def test_fraction_sample(spark, medium_dir, scratch):
    cells = terrain.distinct_cells(spark, medium_dir)
    n = cells.count()
    ids = lambda *args: {r.cell_id for r in terrain.terrain_fraction_sample(spark, *args).select("cell_id").collect()}
    drawn = ids(medium_dir)
    assert abs(len(drawn) - n / 10) <= 0.5
    cells.union(cells.limit(50)).repartition(7).write.parquet(table_path(scratch, "terrain"))
    assert ids(scratch) == drawn
    assert ids(medium_dir, 1) != drawn
