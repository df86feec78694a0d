"""Mix sources to target weights by iterative proportional fitting.

The corpus is first summed up to cells, one per combination of source, language and topic.
The token weights of the cells are then scaled to one margin after another (raking) until
every margin meets its target share. A document is taken as often as its cell's weight says:
the whole part for certain, and once more with the fraction as its probability. The size of
the sample is set by the caller and doesn't depend on any single cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.session import new_work_dir, stage

MARGINS = ("source", "lang", "topic")


def document_form(text: Column) -> Column:
    """A coarse topic told from the form of a text: licensed, tabular, marked up, itemised or prose."""
    chars = F.length(text)
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return (F.when(F.coalesce(chars, F.lit(0)) == 0, "empty").when(F.contains(text, F.lit("icense")), "licensed")
            .when(F.contains(text, F.lit(" | ")), "tabular").when(F.contains(text, F.lit("### ")), "marked up")
            .when(lines * 80 > chars, "itemised").otherwise("prose"))


def _value(column: Column) -> Column:
    """A margin's value as text that tells null from every other value."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit("null"))


def tempered_targets(cells: DataFrame, margin: str, exponent: float) -> DataFrame:
    """(margin, target): each value's share of all tokens to the power ``exponent``, scaled to 1.
    Below 1 it lifts small values and lowers large ones."""
    sizes = cells.groupBy(margin).agg(F.sum("n_tokens").alias("n"))
    total = sizes.agg(F.sum(F.pow("n", F.lit(exponent))).alias("all"))
    return sizes.join(F.broadcast(total)).select(margin, (F.pow("n", F.lit(exponent)) / F.col("all")).alias("target"))


def given_targets(cells: DataFrame, margin: str, given: DataFrame) -> DataFrame:
    """(margin, target) for every value in ``cells``, from the caller's table of shares.

    Values that the table lacks divide what its shares leave of 1, in proportion to their tokens.
    If the shares add up to 1 or more (0.98 is enough, for rounded ones), such values keep their
    present share, and the table's values divide the rest in proportion. Shares of values that
    don't occur go to the others.
    """
    given = (given.select(_value(F.col(margin)).alias(margin), F.col("target").cast("double").alias("given"))
             .where("given is not null").groupBy(margin).agg(F.sum("given").alias("given")))
    total, least = given.agg(F.sum("given"), F.min("given")).first()
    if least is not None and least < 0:
        raise ValueError(f"a target share of {margin} is negative")
    shares = cells.groupBy(margin).agg(F.sum("n_tokens").alias("n")).join(given, margin, "left")
    n, listed, other = shares.agg(F.sum("n"), F.sum("given"), F.sum(F.when(F.col("given").isNull(), F.col("n")))).first()
    n, listed, other, total = n or 1.0, listed or 0.0, other or 0.0, total or 0.0
    if total < 0.98:
        of_given, of_other = 1.0, (1 - total) / (other or 1.0)
    else:
        of_given, of_other = (1 - other / n) / (listed or 1.0), 1 / n
    all_shares = listed * of_given + other * of_other or 1.0
    return shares.select(margin, (F.coalesce(F.col("given") * of_given, F.col("n") * of_other) / all_shares).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], path: str, tolerance: float = 1e-4, max_rounds: int = 30) -> DataFrame:
    """``cells`` (the margins, n_tokens) with ``weight``, so that every margin's weighted token shares
    meet its targets up to ``tolerance``, or as close as ``max_rounds`` rounds come if the targets
    contradict each other. Each round is written under ``path``."""
    current = stage(cells.withColumn("weight", F.lit(1.0)), f"{path}/round-0")
    all_tokens = current.agg(F.sum("n_tokens")).first()[0] or 0
    for turn in range(1, max_rounds + 1):
        scaled, off = current, F.lit(0.0)
        for margin, target in targets.items():
            sums = scaled.groupBy(margin).agg(F.sum(F.col("n_tokens") * F.col("weight")).alias("now"))
            # Where other margins' targets of 0 have left nothing, there is nothing to scale.
            factor = sums.join(target, margin).select(
                margin, F.when(F.col("now") > 0, F.col("target") * all_tokens / F.col("now")).otherwise(1.0).alias("factor"))
            scaled = scaled.join(factor, margin).withColumn("weight", F.col("weight") * F.col("factor"))
            off = F.greatest(off, F.abs(F.col("factor") - 1))
            scaled = scaled.withColumn("off", off).drop("factor")
            off = F.col("off")
        scaled = stage(scaled.select(*cells.columns, "weight", "off"), f"{path}/round-{turn}")
        furthest = scaled.agg(F.max("off")).first()[0]
        current = scaled.drop("off")
        if furthest is None or furthest <= tolerance:
            break
    return current


def _in_cells(documents: DataFrame, seed: int, margins: Sequence[str]) -> DataFrame:
    """(document, the margins, n_tokens, draw): each row as a whole, its cell, and its number from 0 to 1."""
    text = F.col("text").cast("string")
    values = [(_value(F.col(m)) if m in documents.columns else _value(document_form(text))).alias(m) for m in margins]
    tokens = F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1)).cast("long")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", text), F.lit(1 << 53)) / float(1 << 53)
    return documents.select(F.struct("*").alias("document"), *values, tokens.alias("n_tokens"), draw.alias("draw"))


def _cell_weights(docs: DataFrame, exponent: float, rate: float, margins: Sequence[str], targets: dict[str, DataFrame] | None,
                  path: str) -> DataFrame:
    """(the margins, weight, expected): how often a document of each cell is taken on average."""
    cells = stage(docs.groupBy(*margins).agg(F.sum("n_tokens").cast("double").alias("n_tokens")), f"{path}/cells")
    given = targets or {}
    wanted = {m: stage(given_targets(cells, m, given[m]) if m in given else tempered_targets(cells, m, exponent), f"{path}/target-{m}")
              for m in margins}
    weights = rake(cells, wanted, f"{path}/rake")
    present, weighted = weights.agg(F.sum("n_tokens"), F.sum(F.col("n_tokens") * F.col("weight"))).first()
    scale = rate * present / weighted if weighted else 0.0
    return weights.select(*margins, "weight", (F.col("weight") * scale).alias("expected"))


def _copies() -> Column:
    whole = F.floor("expected")
    return (whole + (F.col("draw") < F.col("expected") - whole).cast("int")).cast("int")


def mixing_weights(documents: DataFrame, exponent: float = 0.9, seed: int = 29, margins: Sequence[str] = MARGINS,
                   targets: dict[str, DataFrame] | None = None, rate: float = 1.0) -> DataFrame:
    """Per document row: doc_id, the margins, n_tokens, weight, probability, sampled and copies.

    ``documents`` has doc_id and text; a margin that it lacks is the text's form (topic). Margins
    are compared as text, and null is a value of its own. ``targets`` maps a margin to a table
    (margin, target) of shares, which may lack values (see ``given_targets``); the default
    flattens the present shares with ``exponent``.
    The sample has ``rate`` times the tokens of ``documents`` on average. ``copies`` tells how
    often it holds the document, ``sampled`` whether it does, and ``probability`` how likely that
    was. ``copies`` depends on the seed, id and text: equal rows share their fate. A text
    without a word counts as one token.
    """
    path = new_work_dir(documents.sparkSession, "mixing")
    docs = stage(_in_cells(documents, seed, margins).select("document.doc_id", *margins, "n_tokens", "draw"), f"{path}/documents")
    weights = _cell_weights(docs, exponent, rate, margins, targets, path)
    plain = [F.when(F.col(m).startswith("="), F.substring(m, 2, 1 << 30)).alias(m) for m in margins]
    return docs.join(weights, list(margins)).select(
        "doc_id", *plain, "n_tokens", "weight", F.least("expected", F.lit(1.0)).alias("probability"),
        (_copies() > 0).alias("sampled"), _copies().alias("copies"))


def sample_mixture(documents: DataFrame, exponent: float = 0.9, seed: int = 29, rate: float = 1.0) -> DataFrame:
    """The rows of ``documents`` as often as the mixture takes them. Each row is decided where it
    lies, so ids may be missing or repeated."""
    docs = _in_cells(documents, seed, MARGINS)
    weights = _cell_weights(docs, exponent, rate, MARGINS, None, new_work_dir(documents.sparkSession, "mixing"))
    taken = docs.join(weights, list(MARGINS)).select("document", F.explode(F.array_repeat(F.lit(True), _copies())))
    return taken.select("document.*")
