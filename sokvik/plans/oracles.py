"""Reference SQL for DuckDB, keyed by job name, for the jobs whose result SQL states exactly.

The SQL runs over the stored tables registered as views under their own names; each
statement lives next to the job it describes.
"""

from __future__ import annotations

from sokvik.plans import index_jobs as IJ
from sokvik.plans import ingest_jobs as GJ


def oracle_queries() -> dict[str, str]:
    return {
        "flatten_newlines": GJ.FLAT_PAGE_TEXT_SQL,
        "dehyphenate": GJ.CLEAN_PAGE_TEXT_SQL,
        "assemble_pages": GJ.ASSEMBLED_PAGES_SQL,
        "skip_existing_ids": GJ.UNSTORED_MEMBERS_SQL,
        "first_member_versions": GJ.FIRST_MEMBER_VERSIONS_SQL,
        "parse_json_records": GJ.PARSED_RECORDS_SQL,
        "flatten_metadata": GJ.FLAT_RECORDS_SQL,
        "filter_doc_types": GJ.REPORT_TYPES_SQL,
        "select_attachment": GJ.ATTACHMENTS_SQL,
        "quarantine_records": GJ.QUARANTINE_SQL,
        "override_titles": GJ.OVERRIDDEN_TITLES_SQL,
        "url_query_param": GJ.LANDING_URNS_SQL,
        "rebuild_index": IJ.INDEX_FIELD_SUMMARY_SQL,
        "validate_documents": GJ.VALIDATION_FAILURES_SQL,
        "index_pending": IJ.INDEXED_STORE_SQL,
        "ingest_report": GJ.INGEST_REPORT_SQL,
        "count_pending": IJ.PENDING_COUNT_SQL,
        "scan_pending": IJ.PENDING_DOCUMENTS_SQL,
    }
