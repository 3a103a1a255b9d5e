"""Run a corpus report from the command line: `python -m tabloom.llm list`."""

from tabloom.cli import main
from tabloom.llm.jobs import reports

REPORTS = (
    reports.benchmark_contamination,
    reports.infilling_samples,
    reports.jaccard_groups,
    reports.license_scan,
    reports.nearest_neighbors,
    reports.personal_data,
    reports.quality_rules,
    reports.quality_scores,
    reports.sequence_packing,
    reports.substring_dedup,
    reports.suffix_array_dedup,
)

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
