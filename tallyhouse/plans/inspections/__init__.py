"""Pipelines for a lab's cable test records: data entry, specification limits and customer reports."""

from tallyhouse.plans.inspections.limits import (
    apply_spec_limits,
    covering_thickness_check,
    spec_conformance_summary,
    spec_limit_violations,
    unmatched_spec_keys,
)
from tallyhouse.plans.inspections.orders import (
    file_orders,
    inspection_report,
    order_report_catch_up,
    order_report_routing,
    order_report_rows,
    project_pick_list,
    task_pick_list,
)
from tallyhouse.plans.inspections.staging import (
    assign_entry_ids,
    inspection_append,
    inspection_number_and_append,
    inspection_staging_rejects,
    next_entry_id,
)
from tallyhouse.plans.inspections.verdict_model import (
    inspection_verdict_model,
    predict_with_verdict_model,
)

__all__ = [
    "apply_spec_limits",
    "assign_entry_ids",
    "covering_thickness_check",
    "file_orders",
    "inspection_append",
    "inspection_number_and_append",
    "inspection_report",
    "inspection_staging_rejects",
    "inspection_verdict_model",
    "next_entry_id",
    "order_report_catch_up",
    "order_report_routing",
    "order_report_rows",
    "predict_with_verdict_model",
    "project_pick_list",
    "spec_conformance_summary",
    "spec_limit_violations",
    "task_pick_list",
    "unmatched_spec_keys",
]
