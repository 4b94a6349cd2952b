"""Rejection risk on held-out revisions, and unusual landed files against a brute-force check."""

import datetime as dt
import statistics

from vellum.operators import anomalies as A
from vellum.operators.verdicts import flag_rows
from vellum.plans import insights
from vellum.schema import EXPORT_COLUMNS, RAW_COLUMNS, RAW_SCHEMA


def test_rejection_risk_ranks_and_matches_unseen_rejections(spark, sf01):
    quality = insights.rejection_risk_quality(spark, sf01)
    assert quality["rows"] > 1000
    assert quality["auc"] >= 0.55
    assert abs(quality["mean_p"] - quality["share"]) <= 0.05
    scored = insights.rejection_risk_model(spark, sf01)
    assert scored.columns == ["drawing_number", "revision", "p_reject"]
    bounds = scored.agg({"p_reject": "min"}).first()[0], scored.agg({"p_reject": "max"}).first()[0]
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


T0 = dt.datetime(2025, 1, 6, 7)


def _rows(file_no, n, blank_clients=0, copies=0):
    out = []
    for i in range(n):
        values = {c: None for c in EXPORT_COLUMNS}
        values.update(drawing_number=f"D-{file_no}-{i}", revision="A", client_name="" if i < blank_clients else "Acme")
        values.update(source_file=f"f{file_no}", landed_at=T0 + dt.timedelta(days=file_no))
        out.append(tuple(values[c] for c in RAW_COLUMNS))
    return out + out[:copies]


def test_files_unlike_their_sender_are_flagged(spark):
    # Sender "a" usually sends about 100 clean rows; file 7 lacks clients in half its
    # rows, file 8 is tiny and file 9 declares more rows than arrived.  Sender "b"
    # has too few files for a norm of its own, so its tiny file 11 stands out among all files.
    sizes = {1: 100, 2: 96, 3: 104, 4: 99, 5: 101, 6: 98, 7: 100, 8: 3, 9: 97, 10: 100, 11: 4}
    rows = []
    for n, size in sizes.items():
        rows += _rows(n, size, blank_clients=50 if n == 7 else 0, copies=1 if n in (2, 3) else 0)
    manifest = [
        (n, f"f{n}", T0 + dt.timedelta(days=n), ("b" if n >= 10 else "a"), size + (1 if n in (2, 3) else 0) + (5 if n == 9 else 0))
        for n, size in sizes.items()
    ]
    manifest_df = spark.createDataFrame(manifest, "file_id long, file_path string, landed_at timestamp, uploader string, declared_rows long")
    flagged = flag_rows(spark.createDataFrame(rows, RAW_SCHEMA))
    got = {r.file_id: sorted(r.reasons) for r in A.file_anomalies(flagged, manifest_df).collect()}
    assert got == {
        1: [], 2: [], 3: [], 4: [], 5: [], 6: [],
        7: ["bad_rate_high", "missing_client_rate_high"],
        8: ["size_small"],
        9: ["declared_rows_mismatch"],
        10: [], 11: ["size_small"],
    }
    # the sender medians agree with a direct computation
    a_sizes = [sizes[n] + (1 if n in (2, 3) else 0) for n in range(1, 10)]
    row = A.file_anomalies(flagged, manifest_df).where("file_id = 1").first()
    assert abs(row.sender_median_rows - statistics.median(a_sizes)) < 1e-6
