"""Mixing sources to target weights by iterative proportional fitting.

Tokens are counted per cell, a combination of source, language and topic. The cells' weights are
then raked: scaled to the targets of one dimension after the other until all agree. The ratio of a
cell's weight to its tokens says how its documents should be sampled. All steps are DataFrame
expressions, and beyond the first aggregation they handle cells, not documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.storage import stored

DIMENSIONS = ("source", "lang", "topic")
#: Cells are few beside documents, so their tables are kept in few partitions.
CELL_PARTITIONS = 8


def text_form(text: Column) -> Column:
    """A coarse topic for texts without one: table, markup or prose, by their share of marks."""

    def share(marks: str) -> Column:
        return 1 - F.length(F.translate(text, marks, "")) / F.greatest(F.length(text), F.lit(1))

    return F.when(share("|") > 0.02, "table").when(share("#*$%&<>") > 0.04, "markup").otherwise("prose")


def token_estimate(text: Column) -> Column:
    """About four characters to a token, and one at least."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.length(text), F.lit(0)) / 4)).cast("long")


def _targets(cells: DataFrame, name: str, wanted: dict[str, float], flatten: float) -> DataFrame:
    """Target share of each value of a dimension.

    `wanted` sets shares outright. The other values divide what it leaves in proportion to their
    tokens to the power of `flatten`: 1 keeps the corpus as it is, 0 makes all equal.
    """
    sums = cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(flatten)).alias("pull"))
    named = F.col(name).isin(*wanted) if wanted else F.lit(False)
    rest = sums.where(~F.coalesce(named, F.lit(False))).agg(F.sum("pull")).first()[0]
    share = F.col("pull") / F.lit(rest or 1.0) * max(0.0, 1 - sum(wanted.values()))
    for value, given in wanted.items():
        share = F.when(F.col(name) == value, F.lit(float(given))).otherwise(share)
    return sums.select(name, share.alias("target"))


def _reachable(cells: DataFrame, name: str, wanted: DataFrame, keep: float) -> DataFrame:
    """The targets of a dimension, none above what its tokens can give to a sample of a share `keep`.

    What a value can't give is divided among the others in proportion to their targets.
    """
    sums = cells.groupBy(name).agg(F.sum("tokens").alias("tokens")).join(wanted, name)
    groups = stored(sums.withColumn("mix_weight", F.col("target") / F.col("tokens")).coalesce(CELL_PARTITIONS), "mix-groups")
    given = F.col("tokens") * F.least(F.lit(1.0), F.col("mix_weight") * _scale(groups, keep))
    total = groups.agg(F.sum(given)).first()[0] or 1.0
    return groups.select(name, (given / F.lit(total)).alias("target"))


def raked_cells(weighted: DataFrame, wanted: dict[str, DataFrame], tolerance: float, most_rounds: int, most: Column | None = None) -> DataFrame:
    """Scale `weight` of cells of DIMENSIONS so that its sums meet the targets, with no weight above `most`.

    Each cell carries its targets along, so a round needs no joins: its plan stays short, and a run of
    many rounds doesn't fill the memory of Spark's driver."""
    columns = weighted.columns
    for name in DIMENSIONS:
        weighted = weighted.join(wanted[name].select(name, F.col("target").alias(f"{name}_target")), name)
    for _ in range(most_rounds):
        weighted = weighted.withColumn("before", F.col("weight"))
        for name in DIMENSIONS:
            total = F.sum("weight").over(Window.partitionBy(name))
            scaled = F.col("weight") * (F.col(f"{name}_target") / F.greatest(total, F.lit(1e-300)))
            weighted = weighted.withColumn("weight", scaled if most is None else F.least(scaled, most))
        weighted = stored(weighted.coalesce(CELL_PARTITIONS), "mix-cells")
        moved = weighted.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.greatest("weight", F.lit(1e-12)))).first()[0]
        weighted = weighted.drop("before")
        if moved is None or moved <= tolerance:
            break
    return weighted.select(*columns)


def _scale(factors: DataFrame, keep: float) -> float:
    """The scale under which probabilities of at most 1 keep a share `keep` of all tokens."""
    ends = factors.agg(F.min(F.when(F.col("mix_weight") > 0, F.col("mix_weight"))), F.max("mix_weight"), F.sum("tokens")).first()
    if ends[0] is None:
        return 1.0
    low, high = keep / ends[1], 1 / ends[0]
    for _ in range(2):  # each pass narrows the range 32-fold
        steps = [low * (high / low) ** (i / 32) for i in range(33)]
        sums = [F.sum(F.col("tokens") * F.least(F.lit(1.0), F.col("mix_weight") * step)) for step in steps]
        kept = factors.agg(*sums).first()
        at = next((i for i, tokens in enumerate(kept) if tokens >= keep * ends[2]), 32)
        low, high = steps[max(0, at - 1)], steps[at]
    return high


def mixing_weights(
    docs: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    flatten: float = 0.7,
    keep: float = 0.7,
    tolerance: float = 0.02,
    most_rounds: int = 12,
    seed: int = 1,
) -> DataFrame:
    """Add topic, n_tokens, mix_weight, probability and kept to every document.

    `mix_weight` is the factor by which the document's cell should grow or shrink; the probability
    lets about a share `keep` of all tokens stay. A source, language or topic with fewer tokens than
    its target asks for gives all, and the others make up for it, so that the sample still meets
    every target that can be met. `kept` draws by a hash of doc_id, so a rerun keeps the
    same documents. Null sources, languages and topics are a value of their own. A
    `topic` column is used if there is one, else the text's form. Rows that repeat a doc_id are kept
    or dropped together. Columns of `docs` with the names of the added ones are replaced.
    """
    added = ("tokens", "n_tokens", "mix_weight", "probability", "kept")
    topic = F.col("topic").cast("string") if "topic" in docs.columns else text_form(F.coalesce(F.col("text"), F.lit("")))
    marked = docs.drop(*added).withColumns({"topic": topic, "n_tokens": token_estimate(F.col("text"))})
    keys = {name: F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")) for name in DIMENSIONS}
    cells = stored(marked.groupBy(*(key.alias(name) for name, key in keys.items())).agg(F.sum("n_tokens").alias("tokens")).coalesce(CELL_PARTITIONS), "mix-tokens")
    given = {name: {f"={value}": share for value, share in shares.items()} for name, shares in (targets or {}).items()}
    wanted = {name: stored(_targets(cells, name, given.get(name, {}), flatten).coalesce(CELL_PARTITIONS), "mix-targets") for name in DIMENSIONS}
    raked = raked_cells(cells.withColumn("weight", F.col("tokens").cast("double")), wanted, tolerance, most_rounds)
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    # The sample is raked on its own: no cell can give more tokens than it has.
    reachable = {name: stored(_reachable(cells, name, wanted[name], keep).coalesce(CELL_PARTITIONS), "mix-targets") for name in DIMENSIONS}
    has = F.col("tokens") / F.lit(keep * total)
    drawn = raked_cells(raked.withColumn("mix_weight", F.col("weight") * F.lit(total) / F.col("tokens")), reachable, tolerance, most_rounds, has)
    chances = drawn.withColumn("chance", F.col("weight") / has)
    scale = _scale(chances.select("tokens", F.col("chance").alias("mix_weight")), keep)
    factors = chances.select(*(F.col(name).alias(f"_{name}") for name in DIMENSIONS), "mix_weight", F.least(F.lit(1.0), F.col("chance") * F.lit(scale)).alias("probability"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    same_cell = [keys[name] == F.col(f"_{name}") for name in DIMENSIONS]
    return (
        marked.join(factors, same_cell, "left")
        .drop(*(f"_{name}" for name in DIMENSIONS))
        .withColumn("kept", draw < F.col("probability"))
    )
