"""Mixing sources to target weights, by handing a token budget down a domain-language-source tree.

A node splits its budget among its children by weight. What a child cannot supply goes to its siblings, and
only what all of them lack goes back up, to the parent's siblings. Each leaf then reads its documents epoch
after epoch, each in a seeded order, until its budget is spent. Only built-in expressions are used, and
the texts are read once and never shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    size,
    try_element_at,
    when,
    xxhash64,
)

from streamlens.llm.tables import save
from streamlens.llm.words import extract_words

OTHER_DOMAIN = "other"

_LEAF_COLUMNS = ["domain", "lang", "source"]
_WEIGHT_SCALE = 1_000_000
_DECIMAL_TYPE = "decimal(19, 0)"


@dataclass(frozen=True)
class MixtureConfig:
    """What a mixture should hold.

    Weights are relative to siblings, to six decimals. A name that is not listed weighs 1, and a weight of 0 leaves
    a branch out. ``domains`` gives each source's domain; the rest are in ``OTHER_DOMAIN``. The budget is
    ``total_tokens``, or else ``share`` of the input's tokens. No document is drawn more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = chain(
            self.domain_weights.values(),
            self.lang_weights.values(),
            self.source_weights.values(),
        )
        if self.max_epochs < 1 or min(self.share, self.total_tokens or 0, *weights) < 0:
            raise ValueError(
                "a recipe needs at least one epoch, and no negative weight or budget"
            )

    def weight(self, level: str) -> Column:
        """The weight, as an integer, of the node that the column ``level`` names."""
        weights = {
            "domain": self.domain_weights,
            "lang": self.lang_weights,
            "source": self.source_weights,
        }[level]
        units = {
            name: round(weight * _WEIGHT_SCALE) for name, weight in weights.items()
        }
        return _lookup_or_default(units, level, _WEIGHT_SCALE).cast("long")


def mix_sources(
    docs: DataFrame, recipe: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Draw from (``doc_id``, ``lang``, ``source``, ``text``): one row each time that a document is drawn.

    Returns ``doc_id``, ``domain``, ``lang``, ``source``, ``epoch``, ``draw_order`` (the sort key within that epoch),
    ``n_tokens`` and ``tokens_taken``. The last two differ only for the document in which a leaf's budget ends, so
    ``tokens_taken`` adds up to exactly the budget, or to all there is.

    ``tokens`` counts a row's tokens; by default they are the words of its whole text. A row without tokens is never
    drawn. A null language or source is named ``""``. Repeated rows and rows without an id are drawn like any other.
    """
    named = docs.select(
        col("doc_id").cast("long"),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("lang", "source")
        ),
        (size(extract_words(col("text"))) if tokens is None else tokens)
        .cast("long")
        .alias("n_tokens"),
    )
    sized = save(
        named.withColumn(
            "domain", _lookup_or_default(recipe.domains, "source", OTHER_DOMAIN)
        )
    ).filter("n_tokens > 0")
    leaves = save(
        allocate_leaf_budgets(
            save(sized.groupBy(*_LEAF_COLUMNS).agg(F.sum("n_tokens").alias("supply"))),
            recipe,
        )
    )
    members = sized.join(leaves, _LEAF_COLUMNS).withColumn(
        "full_epochs", expr("budget div supply")
    )
    draw_order = xxhash64(lit(recipe.seed), "epoch", "doc_id")

    whole = members.filter("full_epochs > 0").withColumn(
        "epoch", explode(expr("sequence(0, full_epochs - 1)"))
    )
    whole = whole.withColumns(
        {"draw_order": draw_order, "tokens_taken": col("n_tokens")}
    )
    last = members.withColumn("epoch", col("full_epochs")).withColumn(
        "draw_order", draw_order
    )
    prefix = _select_within_token_budget(
        last.withColumn("wanted", col("budget") % col("supply")).filter("wanted > 0")
    )
    columns = [
        "doc_id",
        *_LEAF_COLUMNS,
        "epoch",
        "draw_order",
        "n_tokens",
        "tokens_taken",
    ]
    return whole.select(columns).unionByName(prefix.select(columns))


def allocate_leaf_budgets(leaves: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Add the ``budget`` to rows of (``domain``, ``lang``, ``source``, ``supply``), all in tokens."""
    total = recipe.total_tokens
    if total is None:
        total = int(recipe.share * (leaves.agg(F.sum("supply")).first()[0] or 0))
    wanted = leaves.filter(least(*map(recipe.weight, _LEAF_COLUMNS)) > 0)
    budgets = None
    for depth, level in enumerate(_LEAF_COLUMNS):
        parent = _LEAF_COLUMNS[:depth]
        nodes = wanted.groupBy(*parent, level).agg(F.sum("supply").alias("supply"))
        if budgets is None:
            nodes = nodes.withColumn("pot", lit(total).cast("long"))
        else:
            nodes = nodes.join(
                budgets.select(*parent, col("budget").alias("pot")), parent
            )
        nodes = nodes.withColumns(
            {
                "weight": recipe.weight(level),
                "capacity": col("supply") * recipe.max_epochs,
            }
        )
        budgets = _allocate_by_weight(nodes, parent, level)
    return budgets.select(*_LEAF_COLUMNS, "supply", "budget")


def _allocate_by_weight(nodes: DataFrame, parent: list[str], level: str) -> DataFrame:
    """Split each parent's ``pot`` by ``weight``, giving no child more than its ``capacity``.

    Children run out in the order of capacity per weight, so one ordered pass finds all that do. The others
    share the rest, with running sums rounded so that no token is lost.
    """
    weight = col("weight")
    capacity = col("capacity")
    pot = col("pot")
    family = Window.partitionBy(*parent)
    scarce_first = family.orderBy(
        capacity.cast(_DECIMAL_TYPE) / weight.cast(_DECIMAL_TYPE), level
    )
    weight_left = F.sum(weight).over(family) - _exclusive_running_sum(
        weight, scarce_first
    )
    pot_left = pot - _exclusive_running_sum(capacity, scarce_first)
    flagged = nodes.withColumn(
        "runs_out",
        capacity.cast(_DECIMAL_TYPE) * weight_left
        <= pot_left.cast(_DECIMAL_TYPE) * weight,
    )

    runs_out = col("runs_out")
    rest = (pot - F.sum(when(runs_out, capacity).otherwise(0)).over(family)).cast(
        _DECIMAL_TYPE
    )
    open_weight = when(runs_out, 0).otherwise(weight)

    def share(part: Column) -> Column:
        return call_function(
            "div", rest * part, greatest(F.sum(open_weight).over(family), lit(1))
        )

    before = _exclusive_running_sum(open_weight, scarce_first)
    return flagged.withColumn(
        "budget",
        when(runs_out, capacity).otherwise(share(before + weight) - share(before)),
    )


def _select_within_token_budget(members: DataFrame) -> DataFrame:
    """The rows that hold the first ``wanted`` tokens of their leaf in ``draw_order``.

    No leaf is sorted. The first two bytes of the order cut it into 256 ranges of 256 cells; their token sums
    tell how much is still wanted at each cell, and only the rows of one cell are ever ordered together.
    """
    rows = members.withColumn("cell", shiftright("draw_order", 48))
    cells = rows.groupBy(*_LEAF_COLUMNS, "cell").agg(
        F.sum("n_tokens").alias("n_tokens"), F.max("wanted").alias("wanted")
    )
    cells = cells.withColumn("range", shiftright("cell", 8))
    ranges = cells.groupBy(*_LEAF_COLUMNS, "range").agg(
        F.sum("n_tokens").alias("n_tokens"), F.max("wanted").alias("wanted")
    )

    def still_wanted(parts: DataFrame, within: list[str], *order: str) -> DataFrame:
        spent = _exclusive_running_sum(
            col("n_tokens"), Window.partitionBy(*within).orderBy(*order)
        )
        return parts.withColumn("wanted", col("wanted") - spent).filter("wanted > 0")

    reached = still_wanted(ranges, _LEAF_COLUMNS, "range")
    for parts, outer, order in (
        (cells, "range", ["cell"]),
        (rows, "cell", ["draw_order", "doc_id", "n_tokens"]),
    ):
        keys = [*_LEAF_COLUMNS, outer]
        reached = still_wanted(
            parts.drop("wanted").join(reached.select(*keys, "wanted"), keys),
            keys,
            *order,
        )
    return reached.withColumn("tokens_taken", least("n_tokens", "wanted"))


def _exclusive_running_sum(value: Column, ordered: WindowSpec) -> Column:
    return (
        F.sum(value).over(
            ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )


def _lookup_or_default(
    values: Mapping[str, object], column: str, default: object
) -> Column:
    if not values:
        return lit(default)
    table = create_map(*map(lit, chain.from_iterable(values.items())))
    return coalesce(try_element_at(table, col(column)), lit(default))
