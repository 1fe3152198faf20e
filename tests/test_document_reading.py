"""Tests for the batch size used when reading documents back. The requests are synthetic."""

from assaylens.queries import publishing
from assaylens.sinks import documents
from assaylens.sinks.word import build_plain_template
from tests.support import write_tables


def test_documents_are_read_in_batches_of_at_most_100(spark, tmp_path, monkeypatch):
    def enforce_batch_limit(batch, rows, schema, original=documents._extended):
        if len(rows) > 100:
            raise MemoryError(f"{len(rows)} documents at once")
        return original(batch, rows, schema)

    monkeypatch.setattr(documents, "_extended", enforce_batch_limit)
    n_requests = 150 * spark.sparkContext.defaultParallelism
    data_dir = write_tables(
        tmp_path,
        report_requests=[{"mu_doc_no": str(n)} for n in range(1, n_requests + 1)],
        report_templates=[{"content": build_plain_template(["{mu_doc_no}"])}],
    )
    reports_df = publishing.report_documents_with_tables(
        spark, data_dir, str(tmp_path / "out")
    )
    assert reports_df.filter("body_text = string(request_id)").count() == n_requests
