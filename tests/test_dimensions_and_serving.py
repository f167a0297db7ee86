"""Census, symptom, reply and registry parsing on hand-built rows."""

from __future__ import annotations

import datetime as dt
from epiweek.operators import registry as RG
from epiweek.operators import serving as SV
from epiweek.schemas import ARTIFACTS

TS = dt.datetime(2024, 10, 1)
HEADER = ('["B01003_001E","B02001_002E","B02001_003E","B02001_004E","B02001_005E",'
          '"B19013_001E","state"]')


def test_extract_sql_cases(spark):
    replies = [
        (1, "q", '{"SQL": "SELECT 1"}'),
        (2, "q", '```json\n{"SQL": "SELECT 1"}\n```'),
        (3, "q", '{"sql": "x"}'),
        (4, "q", "Here is prose, not JSON."),
        (5, "q", '  {\n  "SQL": "SELECT a\\nFROM t"\n}\n'),
        (6, "q", '{"SQL": 5}'),
        (7, "q", '```sql\nSELECT 1\n```'),
        (8, "q", '{"SQL": "SELECT 1"'),
    ]
    df = spark.createDataFrame(replies, "reply_id long, question string, reply string")
    got = {r.reply_id: r.sql for r in SV.extract_sql(df).collect()}
    assert got == {1: "SELECT 1", 2: "SELECT 1", 3: None, 4: None, 5: "SELECT anFROM t",
                   6: None, 7: None, 8: None}


def test_latest_model_uses_text_order(spark):
    paths = [f"pipeline/model_for_370/{m}.joblib"
             for m in ("202412010900-f", "202412080900-a", "202412080900-b")]
    arts = spark.createDataFrame([(p, None, 1, TS) for p in paths], ARTIFACTS)
    row = RG.latest_model(RG.artifact_keys(arts)).first()
    assert row.model_id == "202412080900-b"


def test_artifact_kinds(spark):
    paths = ["pipeline/model_for_12/abc.joblib", "pipeline/model_for_12/abc_metadata.json",
             "tunning_results/12/12_params.json", "Pipeline/model_for_12/abc.joblib",
             "tunning_results/12/13_params.json.bak"]
    arts = spark.createDataFrame([(p, None, 1, TS) for p in paths], ARTIFACTS)
    got = [(r.kind, r.disease_code, r.model_id) for r in RG.artifact_keys(arts).collect()]
    assert got == [("model", "12", "abc"), ("sidecar", "12", "abc"), ("tuning", "12", None),
                   ("other", None, None), ("other", None, None)]
