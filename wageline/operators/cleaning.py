"""Cleaning of landed yearly files into one clean table.

Landed rows keep each source file's published headers as columns. Cleaning is
a list of steps, each of which takes all files and returns them changed:

1. NA tokens become null (every raw column);
2. headers are snake-cased and aliased (per file, from the columns it has);
3. outer white space is stripped from every text value, and the year is read;
4. name, department and job title are title-cased;
5. the ten money columns are parsed, missing or unparsable values as 0 in the
   files that have the column;
6. whole-row duplicates within a file are dropped, keeping the smallest row_seq.

A caller may put steps of its own anywhere into the list. All files are one
table throughout, so the steps fold into one projection and one aggregation.
Which files have a column is metadata: one partially aggregated pass gives, per
file, which columns hold any value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wageline.functions.headers import clean_header_names
from wageline.functions.money import NUMERAL_PATTERN, PARSED_TYPE, money_text, parse_money
from wageline.functions.text import null_tokens, strip_ws, title_case
from wageline.schemas import LANDED_META, MONEY_COLUMNS, NA_TOKENS, TEXT_KEYS, UNKNOWN_TEXT_COLUMNS
from wageline.session import shared_dir


def raw_columns(landed: DataFrame, meta=LANDED_META) -> list[str]:
    """Landed columns that are published headers (everything but provenance)."""
    return [c for c in landed.columns if c not in meta]


def headers_by_file(landed: DataFrame, meta=LANDED_META) -> dict[str, list[str]]:
    """Per source file, its raw headers in table order: the columns with any non-null value."""
    cols = raw_columns(landed, meta)
    flags = landed.groupBy("source_file").agg(
        *[F.max(F.col(c).isNotNull()).alias(f"_h{i}") for i, c in enumerate(cols)])
    return {r["source_file"]: [c for i, c in enumerate(cols) if r[f"_h{i}"]]
            for r in flags.collect()}


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


@dataclass(frozen=True)
class YearlyFiles:
    """Yearly files as one table, ``rows``; ``has`` names for every column the files that have it.

    A column is null in the rows of other files. row_seq and source_file stand
    beside the columns and belong to every row.
    """

    rows: DataFrame
    has: dict[str, frozenset[str]]

    @property
    def files(self) -> frozenset[str]:
        return frozenset().union(*self.has.values())

    def _select(self, columns: dict[str, Column]) -> DataFrame:
        meta = [c for c in (*LANDED_META, COPIES) if c in self.rows.columns]
        return self.rows.select(*meta, *[column.alias(name) for name, column in columns.items()])

    def change(self, names: Iterable[str], how: Callable[[Column], Column]) -> YearlyFiles:
        """Changes the values of those of the named columns that some file has."""
        names = set(names)
        return replace(self, rows=self._select({c: how(_quoted(c)) if c in names else _quoted(c) for c in self.has}))

    def rename(self, names: dict[str, dict[str, str]]) -> YearlyFiles:
        """Renames columns, given for each file as {old name: new name}; two with one name are an error."""
        sources: dict[str, dict[str, set[str]]] = {}
        for old, files in self.has.items():
            for file in files:
                sources.setdefault(names.get(file, {}).get(old, old), {}).setdefault(old, set()).add(file)
        columns = {}
        for new, olds in sources.items():
            taken: dict[str, str] = {}
            for old, files in olds.items():
                for file in files & taken.keys():
                    raise ValueError(f"columns {taken[file]!r} and {old!r} of {file} would both be {new!r}")
                taken |= dict.fromkeys(files, old)
            columns[new] = F.coalesce(*(
                _quoted(old) if files == self.has[old] else F.when(F.col("source_file").isin(sorted(files)), _quoted(old))
                for old, files in olds.items()))
        return YearlyFiles(self._select(columns), {new: frozenset().union(*olds.values()) for new, olds in sources.items()})


#: A step of cleaning.
Step = Callable[[YearlyFiles], YearlyFiles]
#: How many equal rows of a file a clean row stands for.
COPIES = "copies"
#: Which amounts a row states itself.
STATED = "stated"


def yearly_files(landed: DataFrame, headers: dict[str, list[str]] | None = None) -> YearlyFiles:
    """The landed rows with the headers of each file, found in the rows if not given."""
    headers = headers_by_file(landed) if headers is None else headers
    order = [c for c in landed.columns if any(c in names for names in headers.values())]
    return YearlyFiles(landed, {c: frozenset(f for f, names in headers.items() if c in names) for c in order})


def header_names(files: YearlyFiles, aliases: dict | None = None, spaced: bool = True) -> dict[str, dict[str, str]]:
    """{source_file: {header: clean name}}; ``spaced`` says that an underscore stands for a published space."""
    out = {}
    for file in sorted(files.files):
        headers = [c for c, having in files.has.items() if file in having]
        published = [h.replace("_", " ") if spaced else h for h in headers]
        out[file] = dict(zip(headers, clean_header_names(published, aliases)))
    return out


def blank_missing(files: YearlyFiles) -> YearlyFiles:
    """Turns NA tokens into nulls."""
    return files.change(files.has, null_tokens)


def rename_headers(aliases: dict | None = None, spaced: bool = True) -> Step:
    """The step that gives columns their clean names."""
    return lambda files: files.rename(header_names(files, aliases, spaced))


def strip_text(files: YearlyFiles) -> YearlyFiles:
    """Strips outer white space from every value and reads the year as a number."""
    return files.change(files.has, strip_ws).change(["fiscal_year"], lambda c: c.cast("int"))


def title_case_keys(files: YearlyFiles) -> YearlyFiles:
    return files.change(TEXT_KEYS, title_case)


def _read_amounts(files: YearlyFiles) -> YearlyFiles:
    """Reads money as numbers, null where it is missing or not a number."""
    return files.change(MONEY_COLUMNS, parse_money)


def _missing_as_zero(parsed: YearlyFiles) -> YearlyFiles:
    for name in set(MONEY_COLUMNS) & parsed.has.keys():
        having = F.lit(True) if parsed.has[name] == parsed.files else F.col("source_file").isin(sorted(parsed.has[name]))
        parsed = parsed.change([name], lambda c: F.when(having, F.coalesce(c, F.lit(0).cast(PARSED_TYPE))))
    return parsed


def parse_amounts(files: YearlyFiles) -> YearlyFiles:
    """Reads money as numbers; what is missing or not a number counts as 0 where the file has the column."""
    return _missing_as_zero(_read_amounts(files))


def parse_stated_amounts(files: YearlyFiles) -> YearlyFiles:
    """``parse_amounts`` that adds ``stated``, which says for each money column whether the row's text gives a number.

    Every text is read once for both.
    """
    read = _read_amounts(files)
    gives = [_quoted(c).isNotNull() if c in read.has else F.lit(False) for c in MONEY_COLUMNS]
    rows = read.rows.withColumn(STATED, F.struct(*[g.alias(c) for g, c in zip(gives, MONEY_COLUMNS)]))
    return _missing_as_zero(YearlyFiles(rows, read.has | {STATED: read.files}))


def drop_repeated(files: YearlyFiles) -> YearlyFiles:
    """Keeps one of equal rows of a file, as ``first_of_equal`` does."""
    return replace(files, rows=first_of_equal(files.rows))


RENAME_HEADERS = rename_headers()
CLEANING_STEPS: tuple[Step, ...] = (
    blank_missing, RENAME_HEADERS, strip_text, title_case_keys, parse_amounts, drop_repeated)


def cleaning_steps(aliases: dict | None = None, spaced: bool = True) -> tuple[Step, ...]:
    """``CLEANING_STEPS`` with other aliases, or for headers whose underscores are their own."""
    return tuple(rename_headers(aliases, spaced) if step is RENAME_HEADERS else step for step in CLEANING_STEPS)


def clean(files: YearlyFiles, steps: Iterable[Step] = CLEANING_STEPS) -> YearlyFiles:
    """Runs the steps one after the other."""
    return reduce(lambda done, step: step(done), steps, files)


def null_token_rows(landed: DataFrame, tokens=NA_TOKENS, meta=LANDED_META) -> DataFrame:
    """Every raw column with exact NA tokens as null; provenance and fiscal_year unchanged."""
    keep = [c for c in (*meta, "fiscal_year") if c in landed.columns]
    return landed.select(*keep, *[null_tokens(F.col(c), tokens).alias(c)
                                  for c in raw_columns(landed, meta) if c != "fiscal_year"])


def stripped_rows(landed: DataFrame, meta=LANDED_META) -> DataFrame:
    """null_token_rows with outer white space stripped from every raw column."""
    tokened = null_token_rows(landed, meta=meta)
    keep = [c for c in (*meta, "fiscal_year") if c in landed.columns]
    return tokened.select(*keep, *[strip_ws(F.col(c)).alias(c)
                                   for c in tokened.columns if c not in keep])


def cleaned_rows(files: YearlyFiles, steps: Iterable[Step] = CLEANING_STEPS) -> DataFrame:
    """All landed rows cleaned, duplicates included, as row_seq, source_file and the clean columns."""
    return clean_table(clean(files, [step for step in steps if step is not drop_repeated]), "source_file")


def clean_table(files: YearlyFiles, *more: str) -> DataFrame:
    """The columns of the clean table, null where no file has them, with ``more`` of source_file and copies."""
    rest = [c for c in UNKNOWN_TEXT_COLUMNS if c in files.has]
    rest += sorted(set(files.has) - {"fiscal_year", *TEXT_KEYS, *MONEY_COLUMNS, *rest})
    kinds = {"fiscal_year": "int"} | dict.fromkeys(TEXT_KEYS, "string") | dict.fromkeys(MONEY_COLUMNS, PARSED_TYPE)
    core = [_quoted(c) if c in files.has else F.lit(None).cast(kind).alias(c) for c, kind in kinds.items()]
    return files.rows.select("row_seq", *core, *map(_quoted, rest), *more)


def first_of_equal(rows: DataFrame) -> DataFrame:
    """Of equal rows of a file the one with the smallest row_seq; ``copies`` says how many there are.

    Grouping is partially aggregated, so a heavily repeated row collapses
    inside each task before the shuffle. Nulls group together, as equal.
    """
    return rows.groupBy(*dedup_key(rows)).agg(F.min("row_seq").alias("row_seq"), F.count(F.lit(1)).alias(COPIES))


def dedup_key(cleaned: DataFrame) -> list[str]:
    """Columns two rows must share to be duplicates: the file and every clean column."""
    return [c for c in cleaned.columns if c != "row_seq"]


def duplicate_rows(cleaned: DataFrame, row_hash: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """Rows dropped as duplicates: row_seq, duplicate_of (the kept row_seq), fiscal_year.

    A hash finds the rows that may have a twin; only those are compared whole.
    A hot group of copies is split by adaptive skew-join handling.
    """
    key = dedup_key(cleaned)
    hashed = cleaned.withColumn("_hash", row_hash(*key))
    twins = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    shared_dir(cleaned.sparkSession)
    rows = hashed.join(twins, "_hash").checkpoint()
    kept = rows.groupBy("_hash", *key).agg(F.min("row_seq").alias("duplicate_of")).alias("k")
    same = [F.col(f"c.{name}").eqNullSafe(F.col(f"k.{name}")) for name in key]
    return (rows.alias("c").join(kept, [F.col("c._hash") == F.col("k._hash"), *same])
            .where("c.row_seq <> k.duplicate_of").select("c.row_seq", "k.duplicate_of", "c.fiscal_year"))


def transform_clean(landed: DataFrame, steps: Iterable[Step] = CLEANING_STEPS) -> DataFrame:
    """The clean table: every file cleaned under its own headers, duplicates dropped, years unioned."""
    return clean_table(clean(yearly_files(landed), steps))


def header_table(spark: SparkSession, names: dict[str, dict[str, str]]) -> DataFrame:
    """(source_file, raw_header, clean_name) for every header of every file."""
    rows = [(file, raw, name) for file, headers in names.items() for raw, name in headers.items()]
    return spark.createDataFrame(rows, "source_file string, raw_header string, clean_name string")


def money_quarantine(files: YearlyFiles, steps: Iterable[Step] = CLEANING_STEPS) -> DataFrame:
    """Money values present but not numbers: row_seq, fiscal_year, column, raw_value (stripped)."""
    text = clean(files, [step for step in steps if step not in (parse_amounts, drop_repeated)])
    entries = [F.struct(F.lit(m).alias("column"), F.col(m).alias("raw_value")) for m in MONEY_COLUMNS if m in text.has]
    raw = F.col("raw_value")
    return (text.rows.select("row_seq", "fiscal_year", F.inline(F.array(*entries)))
            .where(raw.isNotNull() & (raw != "") & ~money_text(raw).rlike(NUMERAL_PATTERN)))
