"""Entities' municipalities against reference SQL, and the corrected ledger that is stored beside them."""

import pytest
from pyspark.sql import functions as F

from tambo.plans import homologation
from tambo.plans.ledger_common import municipal_ledger, with_ubigeo
from tambo.sources.io import read_current
from tests.duck import connect, rows_equal


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_places_and_corrected_rows(spark, request, folder):
    base = request.getfixturevalue(folder)
    places = homologation.homologate_entity_places(spark, base)
    rows_equal(places, connect(base), homologation.ENTITY_PLACES_SQL)
    stored, rows = with_ubigeo(read_current(spark, "ledger_places")), municipal_ledger(spark, base)
    assert stored.count() == rows.count()
    known = places.where("ubigeo IS NOT NULL").select(
        F.col("SEC_EJEC").alias("entity"), F.col("ubigeo").alias("place"), F.col("rows").alias("n"))
    settled = stored.join(known, F.trim("SEC_EJEC") == F.col("entity"))
    assert settled.count() == known.agg(F.sum("n")).first()[0]
    assert settled.where(~F.col("UBIGEO").eqNullSafe(F.col("place"))).isEmpty()
