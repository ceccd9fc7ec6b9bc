"""Cleaning provider files into holdings lots.

Many layouts are read in one job.  ``spark.read.csv`` would map columns by
position across files with different headers, so files are first turned
into a line table; each file's header line is found by a keyword score,
records are split with a quote-aware tokenizer written as Spark regexes,
and provider headers are mapped to five canonical columns through a small
alias table.  Every step is keyed by ``file_id``, so one file's lines are
processed together and different files never mix.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.dates import first_date
from fundlens.functions.expressions import count_char, lenient_number, strip_ws
from fundlens.sources.raw_files import kept_files

# Whole-word header keywords; a line's score is how many occur in it.
HEADER_TERMS = ["ticker", "symbol", "identifier", "weight", "shares", "quantity",
                "name", "sector", "price", "currency", "market value",
                "notional value"]
HEADER_TEXT_LINES = 301
HEADER_SHEET_ROWS = 300
DATE_SHEET_ROWS = 200

# Provider header -> canonical column.
COLUMN_ALIASES = {
    "Holding_Ticker": ["Ticker", "Symbol", "Holding Ticker", "Security Identifier",
                       "Identifier"],
    "Holding_Name": ["Name", "Description", "Holding Name", "Security Name",
                     "Company Name", "Company"],
    "Weight_Percent": ["Weight (%)", "Weight", "Fund Weight", "Weighting",
                       "% of Net Assets"],
    "Shares": ["Shares", "Shares Held", "Quantity", "Shares/Par Value", "Share/ Par",
               "Share/Par", "Nominal", "Amount"],
    "Market_Value": ["Market Value", "MarketValue", "Value", "Notional Value"],
}
CANONICAL = ["Holding_Ticker", "Holding_Name", "Shares", "Market_Value",
             "Weight_Percent"]
MEASURES = ["Shares", "Market_Value", "Weight_Percent"]

# Cell texts read as missing values.
NULL_TOKENS = ["NA", "N/A", "n/a", "NaN", "nan", "-NaN", "NULL", "null", "None",
               "<NA>", "#N/A", "#NA"]

# Ticker substrings that mark totals, cash and footer rows (case-insensitive).
JUNK_TICKER_WORDS = ["Total", "Cash", "--", "NaN", "As of", "AsOf", "Date", "#"]

DELIMITERS = [",", ";", "\t", "|"]

# Words that mark a line with an as-of date, and one that rules it out.
DATE_LINE_WORDS = ["as of", "asof", "date", "holdings"]
DATE_LINE_VETO = "maturity"


# ---------------------------------------------------------------- file ids

def derive_fund_id(files: DataFrame) -> DataFrame:
    """Fund id: first run of 2-6 capitals in the file name, else the name
    up to its first dot."""
    name = F.substring_index(F.col("path"), "/", -1)
    caps = F.regexp_extract(name, "[A-Z]{2,6}", 0)
    fund = F.when(caps != "", caps).otherwise(F.substring_index(name, ".", 1))
    return kept_files(files).select("file_id", "path", fund.alias("ETF_Ticker"))


# ------------------------------------------------------------ header search

def header_score(text: Column) -> Column:
    low = F.lower(text)
    terms = [F.when(low.rlike(r"\b" + re.escape(t) + r"\b"), 1).otherwise(0)
             for t in HEADER_TERMS]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def header_candidates(lines: DataFrame, sheet_rows: DataFrame | None) -> DataFrame:
    """Lines that may hold the header: the first text lines and sheet rows."""
    text = lines.filter(F.col("line_no") < HEADER_TEXT_LINES).select(
        "file_id", "path", "line_no", "text")
    if sheet_rows is None:
        return text
    sheet = sheet_rows.filter(F.col("line_no") < HEADER_SHEET_ROWS).select(
        "file_id", "path", "line_no", "text")
    return text.unionByName(sheet)


def detect_header(candidates: DataFrame) -> DataFrame:
    """Per file: the earliest best-scoring line; below 2, the first non-blank."""
    scored = candidates.withColumn("score", header_score(F.col("text")))
    nonblank = F.col("text").rlike(r"(?U)\S")
    per_file = scored.groupBy("file_id", "path").agg(
        F.max("score").alias("best_score"),
        F.min_by("line_no", F.struct(-F.col("score"), F.col("line_no")))
        .alias("best_line"),
        F.min(F.when(nonblank, F.col("line_no"))).alias("first_line"))
    line = F.when(F.col("best_score") >= 2, F.col("best_line")).otherwise(
        F.coalesce(F.col("first_line"), F.col("best_line")))
    return per_file.select("file_id", "path", line.cast("long").alias("header_line_no"),
                           F.col("best_score").cast("int"))


# ------------------------------------------------------------- tokenizing

# A field is quoted only when a quote is its first character; an inch mark
# inside a name is ordinary text.  All repetitions are possessive, so a field of
# any length is matched without recursion.
_QUOTED = '"(?:[^"]++|"")*+'


def _delimiter_regex(d: str) -> str:
    return {"\t": "\\t", "|": "\\|"}.get(d, d)


def _per_delimiter(delim: Column, make) -> Column:
    """``make(d)`` for the row's delimiter; commas when it is unknown."""
    out = F.when(delim == DELIMITERS[1], make(DELIMITERS[1]))
    for d in DELIMITERS[2:]:
        out = out.when(delim == d, make(d))
    return out.otherwise(make(DELIMITERS[0]))


def split_fields(record: Column, delim: Column) -> Column:
    """Quote-aware split of one record by the file's delimiter."""
    def fields(d: str) -> Column:
        e = _delimiter_regex(d)
        return F.regexp_extract_all(F.concat(F.lit(d), record), F.lit(f'{e}({_QUOTED}"[^{e}]*+|[^{e}]*+)'), 1)
    return F.transform(_per_delimiter(delim, fields), _unquote)


def _unquote(f: Column) -> Column:
    """Quoted fields lose their quotes and doubled quotes become one."""
    whole = f'(?s)^{_QUOTED}"'
    inner = F.regexp_extract(f, f'^"((?:[^"]++|"")*+)"', 1)
    return F.when(f.rlike(whole), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), F.regexp_replace(f, whole, ""))).otherwise(f)


def quote_steps(text: Column, delim: Column) -> tuple[Column, Column]:
    """Whether a line ends inside a quoted field, when entered outside and inside one."""
    def opens(d: str) -> str:
        e = _delimiter_regex(d)
        return f'(?:(?:{_QUOTED}"|(?!"))[^{e}]*+{e})*+{_QUOTED}\\z'

    def inside(d: str) -> str:
        e = _delimiter_regex(d)
        # An inch mark inside the field's text does not end it.
        end = f'\\s*(?:{e}|\\z)'
        return f'\\A(?:[^"]++|""|"(?!{end}))*+(?:\\z|"[^{e}]*+{e}{opens(d)})'

    return (_per_delimiter(delim, lambda d: text.rlike("\\A" + opens(d))),
            _per_delimiter(delim, lambda d: text.rlike(inside(d))))


def to_null_token(f: Column) -> Column:
    return F.when((f == "") | f.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(f)


def pick_delimiter(header_text: Column) -> Column:
    counts = [count_char(header_text, d) for d in DELIMITERS]
    best = F.greatest(*counts)
    out = None
    for d, c in zip(DELIMITERS, counts):
        out = F.when(c == best, F.lit(d)) if out is None else out.when(c == best, F.lit(d))
    return out.otherwise(F.lit(","))


# Lines per chunk when regrouping records: a file's lines are split into
# chunks so that one very large file spreads over many window partitions.
CHUNK_LINES = 10_000


def line_chunk(line_no: Column) -> Column:
    return F.floor(line_no / F.lit(CHUNK_LINES)).cast("long")


def with_record_starts(rest: DataFrame) -> DataFrame:
    """Add ``rec``: the first line of the record each line belongs to.

    Needs file_id, line_no, text and the file's ``delim``.  Every line either
    settles whether the next one starts inside a quoted field (``known``), or
    passes the state on, possibly reversed (``turn``).  The last line that
    settles it and the turns since then give the state before any line.  This is
    done within chunks of ``CHUNK_LINES`` lines, for both states a chunk may be
    entered in, and then across the small per-chunk table, so a very large file
    spreads over many tasks.

    A quote that opens a field and is never closed is ordinary text: its line and
    all later ones are records of their own.
    """
    if "chunk" not in rest.columns:
        rest = rest.withColumn("chunk", line_chunk(F.col("line_no")))
    outside, inside = quote_steps(F.col("text"), F.col("delim"))
    rest = rest.withColumns({"o": outside, "i": inside})
    rest = rest.withColumns({"known": F.when(F.col("o") == F.col("i"), F.col("o").cast("int")),
                             "turn": (F.col("o") & ~F.col("i")).cast("int")})
    in_chunk = Window.partitionBy("file_id", "chunk").orderBy("line_no")
    rest = _quote_state(rest, in_chunk, "known", "turn", "at", "turns")
    for name, entered in (("from_out", 0), ("from_in", 1)):
        rest = rest.withColumn(name, F.coalesce("at", F.pmod(F.col("turns") + entered, F.lit(2))) == 0)

    last = F.max_by(F.struct("known", "turn", "at", "turns"), "line_no")
    chunks = rest.groupBy("file_id", "chunk").agg(
        last.alias("last"), F.max(F.when(F.col("from_out"), F.col("line_no"))).alias("start_out"),
        F.max(F.when(F.col("from_in"), F.col("line_no"))).alias("start_in"))
    turned = F.pmod(F.col("last.turns") + F.col("last.turn"), F.lit(2))
    chunks = chunks.withColumns({
        "known": F.coalesce("last.known", F.when(F.col("last.at").isNotNull(), F.pmod(F.col("last.at") + F.col("last.turn"), F.lit(2)))),
        "turn": turned})
    across = Window.partitionBy("file_id").orderBy("chunk")
    chunks = _quote_state(chunks, across, "known", "turn", "at", "turns")
    chunks = chunks.withColumn("entered", F.coalesce("at", F.pmod(F.col("turns"), F.lit(2))))
    chunks = chunks.withColumn("last_start", F.when(F.col("entered") == 0, F.col("start_out")).otherwise(F.col("start_in")))
    chunks = chunks.withColumn("prev_start", F.max("last_start").over(across.rowsBetween(Window.unboundedPreceding, -1)))
    # A file that ends inside a quoted field never closes the quote of its last record.
    whole = Window.partitionBy("file_id")
    after = F.coalesce("known", F.pmod(F.col("entered") + F.col("turn"), F.lit(2)))
    chunks = chunks.withColumn("unclosed", F.when(F.max_by(after, "chunk").over(whole) == 1, F.max("last_start").over(whole)))
    rest = rest.join(chunks.select("file_id", "chunk", "entered", "prev_start", "unclosed"), ["file_id", "chunk"])
    starts = F.when(F.col("entered") == 0, F.col("from_out")).otherwise(F.col("from_in"))
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    start = F.coalesce(F.max(F.when(starts, F.col("line_no"))).over(upto), F.col("prev_start"))
    return rest.withColumn("rec", F.when(F.col("line_no") > F.col("unclosed"), F.col("line_no")).otherwise(start))


def _quote_state(rows: DataFrame, window, known: str, turn: str, at: str, turns: str) -> DataFrame:
    """State before each row where an earlier row settles it (``at``), and all turns before it."""
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn(turns, F.coalesce(F.sum(turn).over(before), F.lit(0)))
    # A settled state is stored as it would be had no turn come before it.
    base = F.when(F.col(known).isNotNull(), F.pmod(F.col(known) + F.col(turns) + F.col(turn), F.lit(2)))
    rows = rows.withColumn("_base", base)
    rows = rows.withColumn("_base", F.last("_base", ignorenulls=True).over(before))
    return rows.withColumn(at, F.pmod(F.col("_base") + F.col(turns), F.lit(2))).drop("_base")


def with_file_headers(lines: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each text file's header (delimiter and fields), and the lines below it with their record (``rec``)."""
    body = lines.join(headers.select("file_id", "header_line_no"), "file_id")
    head = (body.filter(F.col("line_no") == F.col("header_line_no"))
            .select("file_id", F.col("text").alias("header_text")))
    head = head.withColumn("delim", pick_delimiter(F.col("header_text")))
    head = head.withColumn("header", split_fields(F.col("header_text"), F.col("delim")))
    rest = body.filter(F.col("line_no") > F.col("header_line_no"))
    return head, with_record_starts(rest.join(head.select("file_id", "delim"), "file_id"))


def parse_delimited(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Records below each text file's header, as arrays of cell texts.

    A quoted field may span lines: lines are regrouped into records by whether
    they start inside one (see ``with_record_starts``), then each record is
    tokenized.  Records with more fields than the header are dropped; shorter
    ones are padded with NULL.
    """
    head, rest = with_file_headers(lines, headers)
    recs = (rest.groupBy("file_id", "rec")
            .agg(F.array_join(F.transform(
                F.array_sort(F.collect_list(F.struct("line_no", "text"))),
                lambda s: s["text"]), "\n").alias("record")))
    recs = recs.filter(F.col("record").rlike(r"(?U)\S"))
    recs = recs.join(head, "file_id")
    recs = recs.withColumn("fields", split_fields(F.col("record"), F.col("delim")))
    n_head = F.size("header")
    recs = recs.filter(F.size("fields") <= n_head)
    cells = F.transform(F.sequence(F.lit(1), n_head),
                        lambda i: to_null_token(F.try_element_at(F.col("fields"), i)))
    return recs.select("file_id", F.col("rec").cast("long").alias("line_no"),
                       "header", cells.alias("cells"))


def workbook_records(sheet_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Sheet rows below each workbook's header row, with the header's cells."""
    h = headers.select("file_id", "header_line_no")
    rows = sheet_rows.join(h, "file_id")
    head = (rows.filter(F.col("line_no") == F.col("header_line_no"))
            .select("file_id", F.col("cells").alias("header")))
    rec = rows.filter(F.col("line_no") > F.col("header_line_no")).join(head, "file_id")
    return rec.select("file_id", "line_no", "header", "cells")


# ---------------------------------------------------------- column mapping

def alias_table(spark) -> DataFrame:
    rows = [(a, canon) for canon, names in COLUMN_ALIASES.items() for a in names]
    rows += [(c, c) for c in CANONICAL]
    return spark.createDataFrame(sorted(set(rows)), "alias string, canonical string")


def column_positions(records: DataFrame) -> DataFrame:
    """Per file: 0-based position of each canonical column (leftmost wins)."""
    heads = records.select("file_id", "header").dropDuplicates(["file_id"])
    cols = heads.select("file_id", F.posexplode("header").alias("pos", "raw"))
    cols = cols.withColumn("alias", strip_ws(F.regexp_replace("raw", "[\r\n]", "")))
    aliases = F.broadcast(alias_table(records.sparkSession))
    m = cols.join(aliases, "alias")
    return m.groupBy("file_id").agg(
        *[F.min(F.when(F.col("canonical") == c, F.col("pos"))).alias(f"pos_{c}")
          for c in CANONICAL])


def harmonize_columns(records: DataFrame) -> DataFrame:
    """Canonical columns as raw cell texts; files without a ticker column drop.

    Hidden ``has_*`` flags record which measure columns the file has.
    """
    pos = column_positions(records).filter(F.col("pos_Holding_Ticker").isNotNull())
    r = records.join(pos, "file_id")
    sel = [F.try_element_at(F.col("cells"), F.col(f"pos_{c}") + 1).alias(c)
           for c in CANONICAL]
    flags = [F.col(f"pos_{c}").isNotNull().alias(f"has_{c}") for c in MEASURES]
    return r.select("file_id", "line_no", *sel, *flags)


def drop_junk_rows(rows: DataFrame) -> DataFrame:
    """Drop NULL tickers and total, cash and footer rows."""
    pat = "(?i)(?:" + "|".join(re.escape(w) for w in JUNK_TICKER_WORDS) + ")"
    return rows.filter(F.col("Holding_Ticker").isNotNull()
                       & ~F.col("Holding_Ticker").rlike(pat))


def coerce_numerics(rows: DataFrame) -> DataFrame:
    """Measure texts to numbers; keep positive share counts when present."""
    out = rows
    for c in MEASURES:
        out = out.withColumn(c, F.when(F.col(f"has_{c}"), lenient_number(c))
                             .otherwise(F.lit(None).cast("double")))
    keep = ~F.col("has_Shares") | ((F.col("Shares") > 0) & ~F.isnan("Shares"))
    return out.filter(keep)


CLEAN_COLUMNS = ["file_id", "line_no", "Holding_Ticker", "Holding_Name", "Shares",
                 "Market_Value", "Weight_Percent"]


# ---------------------------------------------------------------- as-of date

def extract_as_of_date(lines: DataFrame, sheet_rows: DataFrame | None,
                       files: DataFrame) -> DataFrame:
    """Per kept file: the first valid date on a qualifying line, and its line."""
    cand = lines.select("file_id", "line_no", "text")
    if sheet_rows is not None:
        cand = cand.unionByName(sheet_rows.filter(F.col("line_no") < DATE_SHEET_ROWS)
                                .select("file_id", "line_no", "text"))
    low = F.lower(F.col("text"))
    qual = F.lit(False)
    for w in DATE_LINE_WORDS:
        qual = qual | low.contains(w)
    qual = qual & ~low.contains(DATE_LINE_VETO)
    cand = cand.filter(qual).withColumn("d", first_date(F.col("text")))
    found = (cand.filter(F.col("d").isNotNull()).groupBy("file_id")
             .agg(F.min_by(F.struct("d", "line_no"), "line_no").alias("f")))
    base = kept_files(files).select("file_id", "path")
    out = base.join(found, "file_id", "left")
    return out.select("file_id", "path", F.col("f.d").alias("File_Date"),
                      F.col("f.line_no").cast("long").alias("line_no"))
