"""Repair of rounded account ids and loading of source files, on rows made up for the tests."""

from hustings.operators.accounts import repair_account_ids
from hustings.plans import source_jobs
from hustings.plans.reference_sql import reference_sql

from .helpers import assert_same_rows, sf_dir


def test_rounded_ids_are_recovered_from_archive_names(spark):
    candidates = spark.createDataFrame(
        [
            (1, "123", "u", "N", "P"),
            (2, "1.2346E+18", "u", "N", "P"),
            (3, "1.2346E+18", None, "Le Test", "Zoé"),
            (4, "1.2346E+18", "v", "N", "P"),
            (5, "1.2346E+18", "u", "n", "P"),
            (6, "n/a", "u", "N", "P"),
            (7, "99999999999999999999", "u", "N", "P"),
            (8, "", "u", "N", "P"),
            (9, None, "u", "N", "P"),
            (10, "1E+99999999999", "u", None, "P"),
        ],
        "id long, id_twitter string, username string, nom string, prenom string",
    )
    archives = spark.createDataFrame(
        [
            (1234550000000000000, "u", "N", "P"),  # exactly half a unit below
            (1234550000000000000, "u", "N", "P"),
            (1234549999999999999, "u", "N", "P"),  # one too low
            (1234600000000000001, "", "Le Test", "Zoé"),
            (1234600000000000001, "v", "N", "P"),  # two accounts fit
            (1234600000000000002, "v", "N", "P"),
            (None, "u", "N", "P"),
        ],
        "id_twitter long, username string, nom string, prenom string",
    )
    got = {r.id: (r.id_twitter, r.status) for r in repair_account_ids(candidates, archives).collect()}
    lost = (None, "lost")
    assert got == {
        1: (123, "kept"), 2: (1234550000000000000, "recovered"), 3: (1234600000000000001, "recovered"),
        4: lost, 5: lost, 6: lost, 7: lost, 10: lost,
    }


def test_repaired_candidate_table(spark, tmp_path):
    source = sf_dir("sf0.1")
    report = source_jobs.repair_account_ids(spark, source, str(tmp_path))
    assert_same_rows(report, source, reference_sql("repair_account_ids"))
    table = spark.read.parquet(f"{tmp_path}/candidats")
    assert table.count() == spark.read.parquet(f"{source}/candidats.parquet").count()
    recovered = report.where("status = 'recovered'")
    assert recovered.count() > 0
    assert table.join(recovered, ["id", "id_twitter"]).count() == recovered.count()


def test_source_files_are_numbered_by_place_and_keep_names(spark, tmp_path):
    files, out = tmp_path / "files", str(tmp_path / "raw")
    (files / "archives").mkdir(parents=True)
    header = "a;b;c;d;e;f;g;h\n"
    people = ["Zoé;Le Test;F;;11;u+v;1;", "Al;B;M;;;;0;", "Cy;D;M;;12;;0;"]
    runs = ["3;2022;X;1;001-1;0;0;1", "1;2022;Y;1;001-1;0;0;0", ";2017;Y;1;001-1;0;0;0"]
    (files / "candidats.csv").write_text(header + "\n".join(people) + "\n", "utf-8")
    (files / "affiliation_elections.csv").write_text(header + "\n".join(runs) + "\n", "utf-8")
    (files / "denomination_partis.csv").write_text("a;b\nY;Z\n", "utf-8")
    (files / "contexte_elections.csv").write_text("a;b;c;d;e;f\n2022;12/06/2022;Z;p;q;\n", "utf-8")
    (files / "archives" / "11__u+v__Le Test__Zoé__2022.json").write_text(
        '[{"id": "1", "text": "é"},\n {"id": "1", "text": "é"}]', "utf-8"
    )
    (files / "archives" / "12____D__Cy__2022.json").write_text("[]", "utf-8")
    got = [tuple(r) for r in source_jobs.load_source_files(spark, str(files), out).orderBy("id").collect()]
    assert got == [
        (1, 3, "Cy", "D", 2022, "12/06/2022", None, 0),
        (2, 1, "Zoé", "Le Test", 2022, "12/06/2022", "Z", 2),
        (3, None, None, None, 2017, None, "Z", 0),
    ]
    posts = spark.read.parquet(f"{out}/tweets_archives.parquet")
    assert {r.archive for r in posts.collect()} == {"11__u+v__Le Test__Zoé__2022.json"}
