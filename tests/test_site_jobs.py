"""A new site's first run from CSV folders, and the repair of a broken extract."""

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from wattlake.plans.landing_queries import HeaderCollisionError
from wattlake.sources.lake import read_lake
from wattlake.streaming.ingest import LANDED_SCHEMA, ingest_batch

HEADER = (
    "annee_consommation,meta_categorie_activite,categorie_activite,sous_categorie_activite,"
    "nombre_declaration,surface_declaree,consommation_declaree\n"
)


def test_streamed_files_of_one_date_add_up(spark, scratch):
    # Made-up landings: two files of one date in two batches, the first one landed again, a bad header.
    lake, log = os.path.join(scratch, "lake_stream"), os.path.join(scratch, "lake_stream_log")

    def land(batch_id, name, text):
        file = (name, date(2025, 1, 1), datetime(2025, 1, 1, batch_id), text)
        ingest_batch(spark.createDataFrame([file], LANDED_SCHEMA), batch_id, lake, log)
        return sorted((r.source_file, r.surface_declaree) for r in read_lake(spark, lake).collect())

    record = "2024,m,Bureaux,s,1,{},5\n"
    assert land(0, "nord", HEADER + record.format(1)) == [("nord", 1.0)]
    assert land(1, "sud", HEADER + record.format(2)) == [("nord", 1.0), ("sud", 2.0)]
    both = [("nord", 3.0), ("sud", 2.0)]
    assert land(2, "nord", HEADER + record.format(3)) == both
    assert land(2, "nord", HEADER + record.format(3)) == both
    with pytest.raises(HeaderCollisionError):
        land(3, "sud", "a,A\n1,2\n")
    assert sorted((r.source_file, r.surface_declaree) for r in read_lake(spark, lake).collect()) == both
