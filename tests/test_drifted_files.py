"""Export files whose headers differ from the export schema, written by hand."""

import os
import tempfile

from vellum.schema import EXPORT_COLUMNS, EXPORT_HEADER
from vellum.sources.drifted_files import read_drifted_csv, set_aside_files

FILES = {
    "moved": ("revision,Client Name, DRAWING_number ", ['B,"Acme, ""Inc""",D1', ',,', '" A ",two\xa0words," D2\nD3 "']),
    "renamed": ("drawing_number,customer,revision,extra", ["D4,Acme,A,x", '"",,,']),
    "short": ("drawing_number", ["D5", '""', '"drawing_number"']),
    "twice": ("drawing_number,revision,Revision", ["D6,A,B"]),
    "nameless": ("number,revision", ["D7,A"]),
    "wide": (EXPORT_HEADER + ",,,", ["D8,A,Acme" + "," * 15 + "z"]),
    "headed only": ("drawing_number,revision", []),
    "unlisted": (EXPORT_HEADER, ["D9,A" + "," * 13]),
}


def test_fields_follow_their_names(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, (header, lines) in FILES.items():
        os.makedirs(f"{root}/source_file={name}")
        with open(f"{root}/source_file={name}/part-0.csv", "w", encoding="utf-8") as out:
            out.write("\n".join([header, *lines]) + "\n")
    listed = [(i, name, header) for i, (name, (header, _)) in enumerate(FILES.items()) if name != "unlisted"]
    # Listed again later, under a header that it doesn't have.
    manifest = spark.createDataFrame([*listed, (99, "short", "revision,drawing_number")], "file_id bigint, file_path string, header string")
    rows = read_drifted_csv(spark, root, manifest)
    assert rows.columns == [*EXPORT_COLUMNS, "source_file"]
    found = sorted(((r.source_file, r.drawing_number, r.revision, r.client_name) for r in rows.collect()), key=str)
    assert found == sorted(
        [
            ("moved", "D1", "B", 'Acme, "Inc"'),
            ("moved", None, None, None),
            ("moved", " D2\nD3 ", " A ", "two\xa0words"),
            ("renamed", "D4", "A", None),
            ("renamed", None, None, None),
            ("short", "D5", None, None),
            ("short", None, None, None),
            ("short", "drawing_number", None, None),
            ("wide", "D8", "A", "Acme"),
            ("unlisted", "D9", "A", None),
        ],
        key=str,
    )
    assert {r.source_file: r.reason for r in set_aside_files(manifest).collect()} == {
        "twice": "several names mean revision",
        "nameless": "no name means drawing_number",
    }
