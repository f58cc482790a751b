import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regiolens.functions.numeric import format_percent, parse_positive_int, rate_per
from regiolens.functions.text import EMAIL_PATTERN, email_provider, extract_emails, fold_accents, title_case


def python_fold(s):
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn").lower()


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_fold_examples(spark):
    got = one_col(spark, ["PEÑA", "Güe", "1º", None, "  Córdoba "], fold_accents)
    assert got == ["pena", "gue", "1º", None, "  cordoba "]


def test_title_examples(spark):
    got = one_col(spark, ["o'higgins", "a-b", "2do", "1º de mayo", "SAN JOSÉ", None], title_case)
    assert got == ["O'Higgins", "A-B", "2Do", "1º De Mayo", "San José", None]


# Latin, Greek and Cyrillic letters with and without marks, digits and punctuation.
_ALPHABET = (
    list("abcxyzABCXYZ ñÑáéíóúÁÉÍÓÚüÜçÇàèâêôãõåøæœºª'-.,0123456789")
    + list("ΑάΕέΗήΙίΟόΥύΩώαβγδ")
    + list("АБВгдеёЁйЙїЇ")
)
_letters = st.text(alphabet=st.sampled_from(_ALPHABET), max_size=30)
_letters_with_sharp_s = st.text(alphabet=st.sampled_from(_ALPHABET + ["ß", "\u0301"]), max_size=30)


@settings(max_examples=40, deadline=None)
@given(st.lists(_letters_with_sharp_s, min_size=1, max_size=20))
def test_fold_matches_python(spark, values):
    assert one_col(spark, values, fold_accents) == [python_fold(v) for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(_letters, min_size=1, max_size=20))
def test_title_matches_python(spark, values):
    # Letters whose title-case form differs from their upper-case form are not in the alphabet.
    assert one_col(spark, values, title_case) == [v.title() for v in values]


# Made-up contact cells for the test.
MAIL_CELLS = [
    "a@x.example; b@y.example",
    "s/d",
    None,
    "mailto:Foo.Bar@Yahoo.com.ar.",
    "info@",
    "x@a.example , x@a.example / Z_9%+@sub-d.example.org",
    "",
]


def test_extract_emails_matches_python(spark):
    got = one_col(spark, MAIL_CELLS, extract_emails)
    want = [None if v is None else re.findall(EMAIL_PATTERN, v) for v in MAIL_CELLS]
    assert got == want


def test_email_provider(spark):
    got = one_col(spark, ["a@Mail.Example.Org", "a@Yahoo.com.ar", "x@hostonly"], email_provider)
    assert got == ["mail", "yahoo", "hostonly"]


def test_parse_positive_int(spark):
    cells = ["100", "101", "200.0", "100.5", " 150", "0", "-", "s/d", "", None, "abc", "99.4", " 7 ",
             "100.4999999", "00", " 0", "0.0", "0.5", "-3", "12d", "99999999999", "."]
    got = one_col(spark, cells, parse_positive_int)
    assert got == [100, 101, 200, 101, 150, None, None, None, None, None, None, 99, 7,
                   100, None, None, None, 1, None, None, None, None]


def test_rate_and_percent(spark):
    df = spark.createDataFrame([(5, 1000), (1, 0), (3, None)], "n long, d long")
    rows = df.select(rate_per("n", "d").alias("r"), format_percent(F.lit(0.588235)).alias("p")).collect()
    assert [r.r for r in rows] == [5.0, None, None]
    assert rows[0].p == "58.82%"
