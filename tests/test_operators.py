from decimal import Decimal

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landledger.functions import formats as FM
from landledger.operators import columns as C
from landledger.operators import joins as J
from landledger.operators import ordering as O
from landledger.operators import reshape as R
from landledger.operators.crosstab import crosstab_report
from landledger.operators.numbering import OrderKey, number_rows
from landledger.operators.sections import letter_sections, section_letters
from landledger.operators.udf import calculate_field


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, "a", "b", "c", "x")], "row_id long, Malik string, malik string, owner_right string, SHAPE string")
    assert C.drop_system_columns(df).columns == ["row_id", "Malik", "malik", "owner_right"]
    assert C.drop_system_columns(df, extra=["malik"], keep=["SHAPE"]).columns == ["row_id", "Malik", "owner_right", "SHAPE"]
    assert C.exclude_columns(df, ["Malik"]).columns == ["row_id", "malik", "owner_right", "SHAPE"]
    assert C.keep_columns(df, ["SHAPE", "row_id", "nope"]).columns == ["row_id", "SHAPE"]
    assert C.keep_columns(df, ["SHAPE", "row_id"], order="given").columns == ["SHAPE", "row_id"]
    assert C.drop_columns_containing(df, ["_right"]).columns == ["row_id", "Malik", "malik", "SHAPE"]
    assert C.move_column(df, "SHAPE", 1).columns == ["row_id", "SHAPE", "Malik", "malik", "owner_right"]
    assert C.move_column(df, "row_id", 99).columns[-1] == "row_id"
    assert C.label_columns(df, {"Malik": "Owner", "zzz": "q"}).columns[1] == "Owner"


def test_dedupe_and_find(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a long, b long, c long").toDF("a", "b", "a")
    out = C.dedupe_columns(df)
    assert out.columns == ["a", "b"] and out.first()[0] == 1
    t = spark.createDataFrame([(1, "Genel Toplam"), (2, "x"), (3, "y")], "position long, label string")
    assert [r.position for r in C.find_rows(t, "label", "Genel Toplam").collect()] == [1]
    assert sorted(r.position for r in C.find_rows(t, "label", {"x", "y"}).collect()) == [2, 3]
    keys = spark.createDataFrame([("y",)], "k string")
    assert [r.position for r in C.find_rows(t, "label", keys).collect()] == [3]


def test_nulls_sentinels_recode(spark):
    df = spark.createDataFrame([(None, None), ("a", "NaN")], "s string, t string")
    filled = C.fill_nulls(df, default="Kayit Yok", per_column={"s": "none"})
    assert [tuple(r) for r in filled.collect()] == [("none", "Kayit Yok"), ("a", "NaN")]
    assert [r.t for r in C.sentinel_to_null(df, ["NaN"]).collect()] == [None, None]
    rec = C.recode_values(df, "s", {None: "?", "a": "A"})
    assert [r.s for r in rec.collect()] == ["?", "A"]
    assert C.filter_group(df, "s", None).count() == 0 and C.filter_group(df, "s", "a").count() == 1


def test_update_from_golden(spark):
    target = spark.createDataFrame([(1, "a", "t1"), (2, "b", "t2"), (3, "c", "t3")], "row_id long, k string, v string")
    source = spark.createDataFrame([(1, "a", "s1"), (2, "a", "s2"), (3, "b", None), (4, "z", "s3")], "row_id long, k string, v string")
    out = {r.k: r.v for r in J.update_from(target, source, "k", "k", ["v"]).collect()}
    assert out == {"a": "s2", "b": None, "c": "t3"}
    again = {r.k: r.v for r in J.update_from(J.update_from(target, source, "k", "k", ["v"]), source, "k", "k", ["v"]).collect()}
    assert again == out


def test_joins(spark):
    left = spark.createDataFrame([(1, "L1", 5), (2, None, 6)], "row_id long, guid string, area int")
    right = spark.createDataFrame([(7, "L1", 9), (8, None, 10)], "row_id long, rel string, area int")
    j = J.join_with_suffixes(left, right, ["guid"], ["rel"], ("_tax", "_parcel"))
    assert set(j.columns) == {"row_id_tax", "guid", "area_tax", "row_id_parcel", "rel", "area_parcel"}
    assert j.where("row_id_parcel is not null").count() == 1 and j.count() == 2
    assert J.left_lookup(left, right, "guid", "rel").count() == 2


def test_subtotals_and_totals(spark):
    df = spark.createDataFrame([("A", "x", 1), ("A", "y", 2), ("B", "x", 3)], "o string, u string, n int")
    out = {(r.o, r.u, r.level): r.s for r in R.subtotals(df, ["o", "u"], {"s": F.sum("n")}).collect()}
    assert out == {("A", "x", 2): 1, ("A", "y", 2): 2, ("B", "x", 2): 3, ("A", None, 1): 3, ("B", None, 1): 3, (None, None, 0): 6}
    empty = R.subtotals(df.where("false"), ["o", "u"], {"s": F.sum("n")}).collect()
    assert [(r.level, r.s) for r in empty] == [(0, None)]
    tot = R.append_total_row(df.select("o", "n"), "o", "Total", ["n"]).where("o = 'Total'").first()
    assert tot.n == 6
    rec = R.reconcile_totals(df, df.where("o = 'B'"), "n").first()
    assert (rec.whole_total, rec.parts_total, rec.remainder) == (6, 3, 3)
    assert R.record_count(df).first()[0] == 3


def test_pivot_and_reshape(spark):
    df = spark.createDataFrame([("D1", "Verilen", 10.5), ("D1", "Verilen", None), ("D1", "Muaf", 4.0), ("D2", "Muaf", 6.0), (None, "Muaf", 9.0)], "district string, status string, area double")
    p = {r.district: r.asDict() for r in R.pivot_sum_count(df, "district", "status", "area", ["Muaf", "Verilen"]).collect()}
    assert p["D1"]["Verilen_count"] == 2 and p["D2"]["Verilen_sum"] == 0 and p["D1"]["Muaf_sum"] == 4.0
    p2 = {r.district: r.asDict() for r in R.pivot_sum_count(df, "district", "status", "area", ["Muaf", "Verilen"], count_nulls=False).collect()}
    assert p2["D1"]["Verilen_count"] == 1
    long = R.reshape_matrix(spark.createDataFrame([("D1", 1.0, 2.0)], "d string, count double, area double"), ["d"], ["count", "area"])
    assert sorted((r.measure, r.value) for r in long.collect()) == [("area", 2.0), ("count", 1.0)]


def test_stack_and_headers(spark):
    a = spark.createDataFrame([(1, "x")], "n long, s string")
    b = spark.createDataFrame([(2, "y", True)], "n long, s string, f boolean")
    assert R.stack_tables([a, b]).columns == ["n", "s", "source_ordinal"]
    assert R.stack_tables([a, b], columns="all").where("f").count() == 1
    owners = spark.createDataFrame([(1, "HOME"), (2, "ACME")], "row_id long, owner string")
    secs = letter_sections(owners, "owner")
    data = spark.createDataFrame([("A", "port")], "section string, label string")
    out = R.insert_section_headers(data, "section", "label", secs)
    assert sorted(r.label for r in out.collect()) == ["A.) HOME", "B.) ACME", "port"]


def test_ordering(spark):
    df = spark.createDataFrame([(1, "Muaf", 2), (2, "Diğer", 1)], "row_id long, status string, n int")
    out = O.order_by_categories(df, "status", ["Verilen", "Muaf"]).orderBy("position").collect()
    assert [(r.position, r.status, r.n) for r in out] == [(1, "Verilen", None), (2, "Muaf", 2)]
    owners = spark.createDataFrame([("Z",), ("HOME",), ("Total",), ("A",)], "o string")
    got = [r.o for r in owners.withColumn("p", O.pin_first(owners, "o", "HOME", "Total")).orderBy("p").collect()]
    assert got == ["HOME", "A", "Z", "Total"]
    cells = spark.createDataFrame([("icinde",), ("disinda",), ("x",)], "zone string")
    lv = {r.zone: r.level_position for r in O.order_matrix_level(cells, "zone", ["icinde", "disinda"]).collect()}
    assert lv == {"icinde": 1, "disinda": 2}
    s = O.sort_rows(spark.createDataFrame([(1, None), (2, 5), (3, 1)], "row_id long, b long"), ["b"])
    assert [r.row_id for r in s.orderBy("position").collect()] == [3, 2, 1]


def test_formats_golden(spark):
    df = spark.createDataFrame([(1234, "5", 1234567.891), (None, "7", 0.125), (None, None, 2.675), (1, " 9", None)], "b long, p string, v double")
    out = df.select(FM.block_parcel_key("b", "p").alias("k"), FM.format_grouped("v").alias("f")).collect()
    assert [r.k for r in out] == ["1234/5", "/7", "/", "1/ 9"]
    assert [r.f for r in out] == ["1,234,567.89", "0.12", "2.67", None]
    t = spark.createDataFrame([("Finans",), (None,)], "s string").select(FM.display_null("s").alias("d")).collect()
    assert [r.d for r in t] == ["Finans", ""]
    u = spark.createDataFrame([(Decimal("1250.00"), "TL"), (None, "TL"), (Decimal("3"), None)], "a decimal(18,2), c string")
    assert [r.x for r in u.select(FM.amount_with_unit("a", "c").alias("x")).collect()] == ["1,250.00 TL", None, None]
    assert spark.range(1).select(FM.layer_file_name(F.lit("SITEGIS.DBO.Yapi"), ".kmz")).first()[0] == "Yapi.kmz"
    k = spark.createDataFrame([("header",), ("data",), ("total",)], "k string").select(FM.classify_rows("k").alias("c")).collect()
    assert [r.c for r in k] == ["section-header", "", "grand-total"]


def test_clerk_dates(spark):
    # made-up clerk-typed dates for the test
    rows = [(" 2010-02-03 ",), ("31-02-2010",), ("2010-02-30",), ("03.04.1601",), ("1999-12-31 23:59:59",), ("1999-12-31 25:00:00",), ("",), (None,), ("junk",)]
    df = spark.createDataFrame(rows, "t string").select("t", FM.parse_clerk_date("t").alias("d"))
    df = df.select("t", F.col("d").cast("string").alias("d"), FM.clerk_date_state("t", "d").alias("s")).collect()
    assert [(r.d, r.s) for r in df] == [
        ("2010-02-03", "parsed"), (None, "invalid"), (None, "invalid"), ("1601-04-03", "parsed"),
        ("1999-12-31", "parsed"), (None, "invalid"), (None, "missing"), (None, "missing"), (None, "invalid"),
    ]


def test_section_letters(spark):
    expected = {1: "A", 26: "Z", 27: "AA", 52: "AZ", 53: "BA", 702: "ZZ", 703: "AAA", 18_278: "ZZZ", 18_279: "AAAA"}
    df = spark.createDataFrame([(n,) for n in expected], "n long")
    assert {r.n: r.l for r in df.select("n", section_letters(F.col("n")).alias("l")).collect()} == expected


def test_crosstab_keeps_owners_when_a_level_has_no_values(spark):
    df = spark.createDataFrame([("A", None), ("B", None), ("B", None)], "o string, level string")
    table = {(r.o, r.level): r.n for r in crosstab_report(df, "o", ["level"], "n").collect()}
    assert table == {("A", "Yatay Toplam"): 0, ("B", "Yatay Toplam"): 0, ("Dikey Toplam", "Yatay Toplam"): 0}


def test_crosstab_has_no_size_limit(spark):
    df = spark.range(1500).select(F.col("id").cast("string").alias("o"), (F.col("id") * 2).cast("string").alias("level"))
    assert crosstab_report(df, "o", ["level"], "n").count() == 1501 * 1501


def test_calculate_field_both_paths(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 3.5)], "row_id long, x double")
    jvm = calculate_field(df, "y", lambda x: x * 2, ["x"])

    def double(s: pd.Series) -> pd.Series:
        return s * 2

    arrow = calculate_field(df, "y", double, ["x"], "double")
    assert [r.y for r in jvm.collect()] == [r.y for r in arrow.collect()] == [4.0, 7.0]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.one_of(st.none(), st.sampled_from(["a", "b", "ç", "Z"]))), max_size=60), st.integers(1, 7))
def test_numbering_is_gap_free_in_order(spark, rows, per_bucket):
    data = [(i, k, s) for i, (k, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "row_id long, k long, s string").repartition(3)
    out = number_rows(df, [OrderKey("k"), OrderKey("s", nulls_last=False), OrderKey("row_id")], rows_per_bucket=per_bucket)
    got = [r.row_id for r in out.orderBy("seq_no").collect()]
    want = [r[0] for r in sorted(data, key=lambda r: (r[1] is None, r[1] or 0, r[2] is not None, r[2] or "", r[0]))]
    assert got == want
    assert sorted(r.seq_no for r in out.collect()) == list(range(1, len(data) + 1))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["H", "A", "B"]), st.sampled_from(["x", "y"]), st.sampled_from(["p", "q", "r"])), max_size=40))
def test_crosstab_margins_equal_cell_sums(spark, rows):
    df = spark.createDataFrame(rows, "o string, l1 string, l2 string")
    t = crosstab_report(df, "o", ["l1", "l2"], "n", pinned="H").collect()
    cells = [r for r in t if r.o != "Dikey Toplam" and r.l1 != "Yatay Toplam"]
    for r in t:
        if r.o == "Dikey Toplam" and r.l1 != "Yatay Toplam":
            assert r.n == sum(c.n for c in cells if (c.l1, c.l2) == (r.l1, r.l2))
        if r.o != "Dikey Toplam" and r.l1 == "Yatay Toplam":
            assert r.n == sum(c.n for c in cells if c.o == r.o)
    corner = [r.n for r in t if r.o == "Dikey Toplam" and r.l1 == "Yatay Toplam"]
    assert corner == [len(rows)]
    owners = {r.o for r in t} - {"Dikey Toplam"}
    n_cells = len({r[1] for r in rows}) * len({r[2] for r in rows})
    assert len(t) == (len(owners) + 1) * (n_cells + 1)
