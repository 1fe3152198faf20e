"""Tests for the Arrow batch size limit, which bounds the template copies a task holds at once."""

from assaylens.queries import publishing
from assaylens.sinks import documents
from tests.support import to_sorted_tuples, write_tables

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_size_is_capped_during_render_and_restored(
    spark, tmp_path, monkeypatch
):
    def spy_publish_manifest(outcomes, folder, original=documents.publish_manifest):
        observed_limits.append(spark.conf.get(ARROW_BATCH_BYTES_KEY))
        return original(outcomes, folder)

    observed_limits = []
    original_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    monkeypatch.setattr(documents, "publish_manifest", spy_publish_manifest)
    data_dir = write_tables(tmp_path, report_requests=[{}])
    manifest_df = publishing.report_documents_render(
        spark, data_dir, str(tmp_path / "out")
    )
    assert to_sorted_tuples(manifest_df, "status") == [("exported",)]
    assert (
        observed_limits == [str(4 << 20)]
        and spark.conf.get(ARROW_BATCH_BYTES_KEY) == original_limit
    )
