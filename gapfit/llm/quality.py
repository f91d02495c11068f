"""A quality classifier co-trained on two views of a document: its text and its page metadata."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from gapfit.llm.arrays import Ragged, map_texts
from gapfit.llm.documents import row_key
from gapfit.llm.training import Logistic, binary_labels, collect_labelled, sigmoid
from gapfit.llm.words import TokenizedTexts
from gapfit.sources.workspace import scratch, store

VIEWS = ("text", "metadata")
WORD_BUCKETS, METADATA_BUCKETS = 64, 256

_BYTE_CLASSES, _REPEAT_WIDTHS = 129, (1, 2, 5)
_NUM_TEXT_FEATURES = _BYTE_CLASSES + WORD_BUCKETS + len(_REPEAT_WIDTHS) + 1


def page_metadata(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Extract metadata features, independent of wording, as rows of ``doc_id`` and ``fact``.

    Features cover each document's source, language, size and line layout. Documents whose
    ``doc_id`` is in `pages` also get ``url`` features (host, scheme, query) and ``html`` markup
    features. Null values produce no feature.
    """

    def explode_features(df: DataFrame, **feature_exprs: str) -> DataFrame:
        features_sql = ", ".join(
            f"'{name}=' || {expr}" for name, expr in feature_exprs.items()
        )
        return df.selectExpr(
            "doc_id", f"explode(array_compact(array({features_sql}))) AS fact"
        )

    def log_bucket_sql(expr: str) -> str:
        return f"floor(2 * log2(1 + {expr}))"

    line_count_sql = r"(1 + octet_length(text) - octet_length(replace(text, '\n')))"
    doc_features = explode_features(
        docs,
        source="source",
        language="lang",
        size=log_bucket_sql("octet_length(text)"),
        lines=log_bucket_sql(line_count_sql),
        line_size=log_bucket_sql(f"octet_length(text) / {line_count_sql}"),
    )
    page_features = explode_features(
        pages,
        host="try_parse_url(url, 'HOST')",
        scheme="try_parse_url(url, 'PROTOCOL')",
        has_query="string(contains(url, '?'))",
        links=log_bucket_sql("regexp_count(html, '<a ')"),
        tag_spacing=log_bucket_sql(
            "octet_length(html) / (1 + regexp_count(html, '<'))"
        ),
    )
    return doc_features.union(page_features)


def score_quality(
    docs: DataFrame,
    metadata: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    exchanges: int = 3,
    exchange_size: int = 250,
    min_confidence: float = 0.95,
) -> DataFrame:
    """Co-train a classifier on ``labels.quality`` and score every row of `docs`.

    Each view starts from at most `max_examples` labelled rows, a quarter of which are held out
    for calibration. In each exchange, a view scores all unlabelled documents and gives the other
    view up to `exchange_size` new pseudo-labels per class that meet `min_confidence`.

    Returns ``doc_id``, the calibrated ``text_score`` and ``metadata_score``, the calibrated
    ensemble ``score``, and ``keep`` (``score >= 0.5``). Null text is treated as empty, text is
    never truncated, and a document may have no `page_metadata`. Null and tied labels are
    ignored; with no labels, every score is 0.5. Duplicate rows get equal scores, other columns
    are ignored, and empty input returns no rows.
    """
    feature_bucket = F.pmod(F.hash("fact"), F.lit(METADATA_BUCKETS))
    metadata_features = metadata.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(feature_bucket)).alias("facts")
    )
    texts = docs.select(
        row_key().alias("row_key"), F.col("doc_id").cast("long"), "text"
    )
    with scratch(docs.sparkSession) as store_temp:
        labels = store_temp(binary_labels(labels, "quality"))
        features_df = store_temp(
            map_texts(
                texts,
                _extract_text_features,
                "row_key long, doc_id long, content binary",
            )
            .join(metadata_features, "doc_id", "left")
            .join(labels, "doc_id", "left")
            .selectExpr(
                "row_key",
                "doc_id",
                "content",
                "coalesce(facts, array()) AS facts",
                "label IS NULL AS unlabelled",
            ),
            wide=True,
        )
        examples = collect_labelled(features_df, labels, max_examples)
        calibration_rows = examples[3::4]
        training_rows = [row for i, row in enumerate(examples) if i % 4 < 3]
        pseudo_labels: dict[str, list[Row]] = {view: [] for view in VIEWS}

        def fit_views() -> dict[str, Logistic]:
            return {
                view: _fit_view(
                    view, training_rows + pseudo_labels[view], calibration_rows
                )
                for view in VIEWS
            }

        models = fit_views()
        for _ in range(exchanges):
            scored = _score_documents(
                features_df.where("unlabelled"),
                models,
                _fit_ensemble(models, calibration_rows),
            )
            new_pseudo_labels = _select_pseudo_labels(
                scored, pseudo_labels, exchange_size, min_confidence
            )
            if not new_pseudo_labels:
                break
            for row in new_pseudo_labels:
                pseudo_labels[row.pupil].append(row)
            models = fit_views()

        scored = _score_documents(
            features_df, models, _fit_ensemble(models, calibration_rows)
        )
        columns = (
            "doc_id",
            "text_score",
            "metadata_score",
            "score",
            "score >= 0.5 AS keep",
        )
        return store(scored.selectExpr(*columns))


def _extract_text_features(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Compute byte and word frequencies, repetition rates and inverse length, quantized to uint8."""
    words = TokenizedTexts(batch["text"])
    features = np.empty((len(batch), _NUM_TEXT_FEATURES))
    for row, text_bytes in enumerate(
        batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
    ):
        byte_classes = np.minimum(
            np.frombuffer(text_bytes, np.uint8), _BYTE_CLASSES - 1
        )
        buckets = words.hashes[words.bounds[row] : words.bounds[row + 1]] % WORD_BUCKETS
        features[row, : _BYTE_CLASSES + WORD_BUCKETS] = np.concatenate(
            [
                np.bincount(byte_classes, minlength=_BYTE_CLASSES)
                / max(len(byte_classes), 1),
                np.bincount(buckets, minlength=WORD_BUCKETS) / max(len(buckets), 1),
            ]
        )
    for column, width in enumerate(_REPEAT_WIDTHS, _BYTE_CLASSES + WORD_BUCKETS):
        ngrams = words.shingles(width)
        features[:, column] = (ngrams.sizes - ngrams.distinct().sizes) / np.maximum(
            ngrams.sizes, 1
        )
    features[:, -1] = 1 / (1 + np.diff(words.bounds))
    packed = [
        row.tobytes() for row in np.rint(255 * np.sqrt(features)).astype(np.uint8)
    ]
    return {
        "row_key": batch["row_key"],
        "doc_id": batch["doc_id"],
        "content": pa.array(packed),
    }


def _build_feature_matrix(view: str, batch: pa.RecordBatch) -> np.ndarray:
    if view == "text":
        features = np.frombuffer(b"".join(batch["content"].to_pylist()), np.uint8)
        return features.reshape(len(batch), _NUM_TEXT_FEATURES) / 16
    buckets = Ragged.from_arrow(batch["facts"])
    indicators = np.zeros((len(batch), METADATA_BUCKETS))
    indicators[buckets.owners, buckets.values] = 1
    return indicators


def _to_training_arrays(
    view: str, rows: Sequence[Row]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert collected rows to arrays of features, labels and sample weights."""
    columns = {
        "content": pa.array([row.content for row in rows], pa.binary()),
        "facts": pa.array([row.facts for row in rows], pa.list_(pa.int32())),
    }
    labels, weights = (
        np.array([(row.label, row.weight) for row in rows]).reshape(-1, 2).T
    )
    return _build_feature_matrix(view, pa.record_batch(columns)), labels, weights


def _fit_view(
    view: str, training_rows: Sequence[Row], calibration_rows: Sequence[Row]
) -> Logistic:
    """Fit one view's classifier and calibrate it on held-out true labels (Platt scaling)."""
    features, labels, _ = _to_training_arrays(view, training_rows)
    base_model = Logistic.fit(features, labels, np.ones(len(labels)), ridge=1.0)
    features, labels, weights = _to_training_arrays(view, calibration_rows)
    calibrator = Logistic.fit(base_model.log_odds(features)[:, None], labels, weights)
    slope = calibrator.weights[0]
    return Logistic(
        slope * base_model.weights, slope * base_model.intercept + calibrator.intercept
    )


def _fit_ensemble(
    models: dict[str, Logistic], calibration_rows: Sequence[Row]
) -> Logistic:
    """Fit a logistic regression that weights each view's log odds."""
    log_odds = [
        models[view].log_odds(_to_training_arrays(view, calibration_rows)[0])
        for view in VIEWS
    ]
    return Logistic.fit(
        np.column_stack(log_odds), *_to_training_arrays(VIEWS[0], calibration_rows)[1:]
    )


def _score_documents(
    features_df: DataFrame, models: dict[str, Logistic], ensemble: Logistic
) -> DataFrame:
    input_columns = ["row_key", "doc_id", "content", "facts"]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_odds = np.array(
                [
                    models[view].log_odds(_build_feature_matrix(view, batch))
                    for view in VIEWS
                ]
            )
            scores = {
                f"{view}_score": probs for view, probs in zip(VIEWS, sigmoid(log_odds))
            }
            passthrough = {name: batch[name] for name in input_columns}
            yield pa.record_batch(
                passthrough | scores | {"score": ensemble.chance(log_odds.T)}
            )

    input_df = features_df.select(input_columns)
    score_schema = "text_score double, metadata_score double, score double"
    return input_df.mapInArrow(
        score_batches, f"{input_df.schema.toDDL()}, {score_schema}"
    )


def _select_pseudo_labels(
    scored: DataFrame,
    pseudo_labels: dict[str, list[Row]],
    max_per_class: int,
    min_confidence: float,
) -> list[Row]:
    """Select each view's most confident predictions per class that are new to the other view."""
    candidates = [
        F.struct(
            F.lit(target_view).alias("pupil"),
            F.expr(f"int({source_view}_score >= 0.5) AS label"),
            F.expr(
                f"greatest({source_view}_score, 1 - {source_view}_score) AS certainty"
            ),
            F.expr(
                f"(row_key IN ({_row_keys_sql(pseudo_labels[target_view])})) IS TRUE AS known"
            ),
        )
        for source_view, target_view in (VIEWS, VIEWS[::-1])
    ]
    # Spark applies the rank limit within each task, before the shuffle.
    confidence_window = Window.partitionBy("pupil", "label").orderBy(
        F.desc("certainty"), "row_key"
    )
    top_candidates = (
        scored.select("row_key", "content", "facts", F.inline(F.array(*candidates)))
        .where(f"certainty >= {min_confidence} AND NOT known")
        .withColumns(
            {"place": F.row_number().over(confidence_window), "weight": F.lit(1.0)}
        )
        .where(f"place <= {max_per_class}")
    )
    return sorted(top_candidates.collect(), key=lambda row: row.row_key)


def _row_keys_sql(rows: Sequence[Row]) -> str:
    return ", ".join(f"{row.row_key}L" for row in rows) or "NULL"
