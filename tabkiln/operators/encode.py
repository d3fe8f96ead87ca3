"""Categorical encoders. Values are compared exactly, as strings, and ordered by code point.

A vocabulary is collected to the driver and inlined in the SQL expression only after a count confirms it is small.
Larger vocabularies remain lookup tables and are joined to the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabkiln.functions import sql
from tabkiln.operators.base import TransformerStep, EstimatorStep, validate_choice
from tabkiln.primitives.lookups import Lookup, lookups_by_column
from tabkiln.primitives.running import running_totals
from tabkiln.primitives.summaries import count_string_values
from tabkiln.runtime import cached, run_concurrently, materialize

NULL_CATEGORY = "MISSING"
UNSEEN_INDEX = -1
MAX_INLINE_VOCABULARY_SIZE = 64


def _collect_small_vocabularies(
    counts: DataFrame, columns: Sequence[str], max_size: int
) -> dict[str, list[str | None]]:
    """Collect the sorted vocabulary (nulls last) of each column with at most `max_size` distinct values."""
    cardinalities = dict(counts.groupBy("position").count().collect())
    small_vocabs = {
        position: []
        for position in range(len(columns))
        if cardinalities.get(position, 0) <= max_size
    }
    for position, key in (
        counts.filter(col("position").isin(list(small_vocabs)))
        .select("position", "key")
        .collect()
    ):
        small_vocabs[position].append(key)
    return {
        columns[i]: sorted(keys, key=lambda key: (key is None, key))
        for i, keys in small_vocabs.items()
    }


def _vocabulary_index_sql(vocabulary: Iterable[str | None], value_expr: str) -> str:
    """Build SQL for a value's 0-based vocabulary index: -1 if not found, or null if the value is null."""
    return f"(array_position({sql.array(map(sql.literal, vocabulary), 'STRING')}, {value_expr}) - 1)"


def _encode_with_lookups(
    df: DataFrame,
    lookups: Mapping[str, Lookup],
    build_expr: Callable[[str], str],
    key: Callable[[DataFrame, str], str] = sql.text,
) -> DataFrame:
    """Join each column to its lookup and replace it with `build_expr(name)`, a SQL expression over lookup columns."""
    encoded = df
    for name, lookup in lookups.items():
        # Sample hot keys from the original input so that sampling does not trigger the earlier joins.
        joined = lookup.expecting(df, key(df, name)).attach(encoded, key(df, name))
        encoded = sql.select(
            sql.with_columns(joined, {name: build_expr(name)}), df.columns
        )
    return encoded


@dataclass
class OneHotEncoder(EstimatorStep):
    """Creates one 0/1 indicator per training category, including null. Unseen categories encode as all zeros.

    The indicators replace the input column, either as columns named `{column}_{value}` or, with `as_array`, as a
    single array column with the original name.
    """

    columns: Sequence[str]
    as_array: bool = False
    max_values: int = 10_000

    def _fit(self, df: DataFrame) -> OneHotEncoderModel:
        with cached(count_string_values(df, self.columns)) as counts:
            vocabularies = _collect_small_vocabularies(
                counts, self.columns, self.max_values
            )
        high_cardinality = [name for name in self.columns if name not in vocabularies]
        if high_cardinality:
            raise ValueError(
                f"{high_cardinality} have over {self.max_values} values; encode them by rank or frequency"
            )
        return OneHotEncoderModel.named_apart_from(
            df.columns, vocabularies, self.as_array
        )


@dataclass
class OneHotEncoderModel(TransformerStep):
    """Fitted one-hot encoder. Stores each column's vocabulary and its indicator column names in matching order."""

    vocabularies: dict[str, list[str | None]]
    names: dict[str, list[str]]
    as_array: bool = False

    @classmethod
    def named_apart_from(
        cls, existing_cols: Iterable[str], vocabularies: dict, as_array: bool = False
    ) -> OneHotEncoderModel:
        """Build a model whose indicator names do not collide with `existing_cols` or with each other.

        Spark column names are case-insensitive, so 'WEB' and 'web' become `channel_WEB` and `channel_web_2`.
        """
        used_names = {name.lower() for name in existing_cols}

        def reserve_unique_name(column: str, value: str | None) -> str:
            # Spark would treat '${' in a column name as the start of a variable substitution.
            base_name = f"{column}_{'null' if value is None else value}".replace(
                "${", "$_{"
            )
            candidates = (
                base_name if suffix == 1 else f"{base_name}_{suffix}"
                for suffix in count(1)
            )
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            used_names.add(name.lower())
            return name

        names = {
            column: [reserve_unique_name(column, value) for value in values]
            for column, values in vocabularies.items()
        }
        return cls(vocabularies, names, as_array)

    def value_indicators(self, column: str) -> list[str]:
        """Return a column's indicator names, excluding the null indicator."""
        return [
            name
            for name, value in zip(self.names[column], self.vocabularies[column])
            if value is not None
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        index_exprs = {}
        for name, values in self.vocabularies.items():
            null_index = len(values) - 1 if None in values else -1
            index_exprs[name] = (
                f"CAST(coalesce({_vocabulary_index_sql(values, sql.text(df, name))}, {null_index}) AS INT)"
            )
        df = sql.with_columns(df, index_exprs)
        if self.as_array:
            return sql.with_columns(
                df, {name: self._indicator_array(name) for name in self.vocabularies}
            )
        indicators = {
            indicator: f"CAST({sql.ident(name)} = {index} AS INT)"
            for name, names in self.names.items()
            for index, indicator in enumerate(names)
        }
        return sql.with_columns(df, indicators).drop(*self.vocabularies)

    def _indicator_array(self, name: str) -> str:
        index = sql.ident(name)
        size = len(self.vocabularies[name])
        one_hot_expr = f"concat(array_repeat(0, {index}), array(1), array_repeat(0, {size - 1} - {index}))"
        return f"IF({index} < 0, array_repeat(0, {size}), {one_hot_expr})"

    def effects(self) -> dict[str, str]:
        indicators = (
            []
            if self.as_array
            else [name for names in self.names.values() for name in names]
        )
        return dict.fromkeys([*self.vocabularies, *indicators], "encode_onehot")


def _fill_null_category_sql(df: DataFrame, name: str) -> str:
    return f"coalesce({sql.text(df, name)}, '{NULL_CATEGORY}')"


@dataclass
class OrdinalEncoder(EstimatorStep):
    """Encodes each category as its 0-based rank in the sorted training vocabulary, treating null as 'MISSING'.

    Unseen categories fail the job unless `allow_unseen` is set, in which case they encode as -1.
    """

    columns: Sequence[str]
    allow_unseen: bool = False

    def _fit(self, df: DataFrame) -> OrdinalEncoderModel:
        with cached(count_string_values(df, self.columns)) as counts:
            small_vocabs = _collect_small_vocabularies(
                counts, self.columns, MAX_INLINE_VOCABULARY_SIZE
            )
            return self._ranks(df, counts, small_vocabs, self.columns)

    def _ranks(
        self,
        df: DataFrame,
        counts: DataFrame,
        small_vocabs: dict[str, list],
        ordinal_cols: Sequence[str],
    ) -> OrdinalEncoderModel:
        inline_vocabs = {
            name: sorted(
                {
                    NULL_CATEGORY if value is None else value
                    for value in small_vocabs[name]
                }
            )
            for name in ordinal_cols
            if name in small_vocabs
        }
        lookup_cols = {
            i: name
            for i, name in enumerate(self.columns)
            if name in ordinal_cols and name not in small_vocabs
        }
        if not lookup_cols:
            return OrdinalEncoderModel(inline_vocabs, {}, self.allow_unseen)
        categories = counts.filter(col("position").isin(list(lookup_cols))).fillna(
            {"key": NULL_CATEGORY}
        )
        categories = (
            categories.select("position", "key").distinct().withColumn("one", lit(1))
        )
        ranked = running_totals(categories, ["position"], [col("key")], ["one"])
        lookups = lookups_by_column(
            ranked.selectExpr("position", "key", "one_running - 1 AS _rank"),
            df,
            lookup_cols,
        )
        return OrdinalEncoderModel(inline_vocabs, lookups, self.allow_unseen)


@dataclass
class OrdinalEncoderModel(TransformerStep):
    """Fitted ordinal encoder. Stores small vocabularies as sorted lists and large ones as rank lookup tables."""

    inline: dict[str, list[str]]
    joined: dict[str, Lookup] = field(default_factory=dict)
    allow_unseen: bool = False

    def _transform(self, df: DataFrame) -> DataFrame:
        df = _encode_with_lookups(
            df,
            self.joined,
            lambda name: self._or_unseen(df, name, "_rank"),
            key=_fill_null_category_sql,
        )
        rank_exprs = {
            name: self._or_unseen(
                df,
                name,
                f"nullif({_vocabulary_index_sql(values, _fill_null_category_sql(df, name))}, -1)",
            )
            for name, values in self.inline.items()
        }
        return sql.with_columns(df, rank_exprs)

    def _or_unseen(self, df: DataFrame, name: str, rank_expr: str) -> str:
        if self.allow_unseen:
            return f"coalesce({rank_expr}, {UNSEEN_INDEX}L)"
        error_prefix = sql.literal(f"Column {name} has a value not seen in training: ")
        return f"coalesce({rank_expr}, raise_error(concat({error_prefix}, {_fill_null_category_sql(df, name)})))"

    def effects(self) -> dict[str, str]:
        return dict.fromkeys([*self.inline, *self.joined], "encode_rank")


@dataclass
class AutoEncoder(OrdinalEncoder):
    """One-hot encodes columns with at most `max_indicators` non-null training categories; ordinal encodes the rest."""

    max_indicators: int = 10

    def _fit(self, df: DataFrame) -> PipelineModel:
        with cached(count_string_values(df, self.columns)) as counts:
            small_vocabs = _collect_small_vocabularies(
                counts,
                self.columns,
                max(MAX_INLINE_VOCABULARY_SIZE, self.max_indicators + 1),
            )
            one_hot_vocabs = {
                name: values
                for name, values in small_vocabs.items()
                if len(set(values) - {None}) <= self.max_indicators
            }
            ordinal_model = self._ranks(
                df,
                counts,
                small_vocabs,
                [name for name in self.columns if name not in one_hot_vocabs],
            )
        return PipelineModel(
            [
                OneHotEncoderModel.named_apart_from(df.columns, one_hot_vocabs),
                ordinal_model,
            ]
        )


@dataclass
class FrequencyEncoder(EstimatorStep):
    """Encodes each category as its relative frequency among non-missing training values, or 0 if null or unseen."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> FrequencyEncoderModel:
        counts = (
            count_string_values(df, self.columns)
            .filter("key IS NOT NULL")
            .withColumnRenamed("n", "_count")
        )
        lookups, totals = run_concurrently(
            lambda: lookups_by_column(counts, df, dict(enumerate(self.columns))),
            lambda: df.selectExpr(
                "count(*)",
                *(f"count({sql.null_if_nan(df, name)})" for name in self.columns),
            ).first(),
        )
        return FrequencyEncoderModel(lookups, dict(zip(self.columns, totals[1:])))


@dataclass
class FrequencyEncoderModel(TransformerStep):
    counts: dict[str, Lookup]
    totals: dict[str, int]

    def _transform(self, df: DataFrame) -> DataFrame:
        return _encode_with_lookups(
            df,
            self.counts,
            lambda name: f"coalesce(_count / {max(self.totals[name], 1)}D, 0D)",
        )

    def effects(self) -> dict[str, str]:
        return dict.fromkeys(self.counts, "encode_frequency")


@dataclass
class TargetEncoder(EstimatorStep):
    """Encodes each category as its mean label in the training data, falling back to the global mean."""

    columns: Sequence[str]
    label: str

    def _fit(self, df: DataFrame) -> TargetEncoderModel:
        labelled = df.filter(f"{sql.number(self.label)} IS NOT NULL")
        label_expr = f"{sql.number(self.label)} AS label"
        keys = sql.array((sql.text(df, name) for name in self.columns), "STRING")
        aggregates = [F.sum("label").alias("_sum"), F.count("*").alias("_count")]
        unpivoted = labelled.selectExpr(
            label_expr, f"posexplode({keys}) AS (position, key)"
        ).filter("key IS NOT NULL")
        lookups, (label_sum, label_count) = run_concurrently(
            lambda: lookups_by_column(
                unpivoted.groupBy("position", "key").agg(*aggregates),
                df,
                dict(enumerate(self.columns)),
            ),
            lambda: labelled.selectExpr(label_expr).agg(*aggregates).first(),
        )
        return TargetEncoderModel(self.label, lookups, label_sum or 0.0, label_count)


@dataclass
class TargetEncoderModel(TransformerStep):
    """Stores label sums and counts per category. Use `transform` on new data and `leave_own_out` on training data."""

    label: str
    sums: dict[str, Lookup]
    label_sum: float
    label_count: int

    def _transform(self, df: DataFrame) -> DataFrame:
        return self._rates(df, own_sum="0D", own_count="0L")

    def leave_own_out(
        self, train_df: DataFrame, id_col: str | None = None
    ) -> DataFrame:
        """Apply leave-one-out encoding to the training data to prevent target leakage.

        Rows with the same `id_col` value are treated as duplicates of one row and are left out together.
        """
        label_expr = sql.number(self.label)
        df, num_copies = train_df, "1L"
        if id_col:
            id_counts = train_df.groupBy(sql.col(id_col).alias("key")).agg(
                F.count("*").alias("_copies")
            )
            lookup = Lookup.measure(materialize(id_counts.filter("_copies > 1")))
            join_key = sql.ident(id_col)
            df = lookup.expecting(train_df, join_key).attach(train_df, join_key)
            num_copies = "coalesce(_copies, 1L)"
        own_count = f"IF({label_expr} IS NULL, 0L, {num_copies})"
        return self._rates(
            df, f"coalesce({label_expr}, 0D) * {own_count}", own_count
        ).drop("_copies")

    def _rates(self, df: DataFrame, own_sum: str, own_count: str) -> DataFrame:
        global_mean = f"try_divide({sql.literal(self.label_sum)} - {own_sum}, {self.label_count}L - {own_count})"
        target_mean = f"coalesce(try_divide(_sum - {own_sum}, _count - {own_count}), {global_mean})"
        return _encode_with_lookups(df, self.sums, lambda name: target_mean)

    def effects(self) -> dict[str, str]:
        return dict.fromkeys(self.sums, "encode_target")


def create_encoder(
    method: str,
    columns: Sequence[str],
    label: str | None = None,
    allow_unseen: bool = False,
) -> EstimatorStep:
    """Create the encoder for a configured `method`: 'auto', 'onehot', 'label', 'frequency' or 'target'."""
    encoders = {
        "auto": AutoEncoder(columns, allow_unseen),
        "onehot": OneHotEncoder(columns),
        "label": OrdinalEncoder(columns, allow_unseen),
        "frequency": FrequencyEncoder(columns),
    }
    if label:
        encoders["target"] = TargetEncoder(columns, label)
    validate_choice("encoding", method, tuple(encoders))
    return encoders[method]
