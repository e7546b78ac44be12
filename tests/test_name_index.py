"""The name index against a plain count, and its alphabetical order."""

import os
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from landledger.plans.name_index import COUNTS, ROLES, in_turkish_order, register_name_index_job


def plain(name):
    for letter in "Iİı":
        name = name.replace(letter, "i")
    return name.replace("i̇", "i").lower()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_match_a_plain_count(spark, tmp_path, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    spellings, counts, records = defaultdict(Counter), defaultdict(Counter), Counter()
    for table, column, count in ROLES:
        for row_id, value in duckdb.sql(f"select row_id, {column} from '{data}/{table}.parquet'").fetchall():
            if name := (value or "").strip(" "):
                spellings[plain(name)][name] += 1
                counts[plain(name)][count] += 1
                records[plain(name), table, column, row_id] += 1
    expected = {min(found, key=lambda s: (-found[s], s)): tuple(counts[key][c] for c in COUNTS) for key, found in spellings.items()}
    rows = register_name_index_job(spark, data, str(tmp_path)).collect()
    assert {r["name"]: tuple(r[c] for c in COUNTS) for r in rows} == expected
    assert sorted(r["position"] for r in rows) == list(range(1, len(expected) + 1))
    (run,) = (tmp_path / "register_name_index").iterdir()
    written = spark.read.parquet(f"{run}/records").collect()
    assert Counter((plain(r["name"]), r["table_name"], r["role"], r["row_id"]) for r in written) == records


def test_names_follow_the_turkish_alphabet(spark):
    ordered = [
        "- Ada", "7 Tepe", "Ada", "Ada Yapı", "Adalar", "Cem", "Cuma", "Çam", "Dağ", "Gül", "Ğ", "Han", "Irmak", "ısı", "İdil", "ilke",
        "Jale", "Kar", "Kâr", "Kara", "Oya", "Öz", "Su", "Şen", "Ufuk", "Üzüm", "Van", "ZEN", "Zen",
    ]
    shuffled = random.Random(1).sample(ordered, len(ordered))
    found = in_turkish_order(spark.createDataFrame([(n,) for n in shuffled], "name string"))
    assert [r["name"] for r in sorted(found.collect(), key=lambda r: r["position"])] == ordered
