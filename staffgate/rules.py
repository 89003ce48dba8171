"""Site rules of the HR source, kept apart from the operators that apply them."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Timestamp at which the directory snapshot is taken; default "now" of every job.
DEFAULT_AS_OF = dt.datetime(2025, 12, 8, 0, 0, 0)


@dataclass(frozen=True)
class Rules:
    """Constants that decide who is staff, who left, and which positions count.

    The defaults are the source's own values: company 21 and person class 21
    mark terminated staff, a contract "end" before 1900-01-02 marks an open
    contract, and only leavers whose contract ended after 2025-12-01 are
    disabled.
    """

    excluded_company: int = 21
    terminated_class: int = 21
    blocked_flag: str = "S"
    open_contract_before: dt.datetime = dt.datetime(1900, 1, 2)
    leaver_ended_after: dt.datetime = dt.datetime(2025, 12, 1)
    position_open_before: dt.datetime = dt.datetime(1900, 1, 1)
    # Companies and branches whose positions feed the directory's position catalog.
    position_companies: tuple[int, ...] = (1, 2, 3, 4, 7, 8, 10)
    position_branches: tuple[int, ...] = (1, 3, 5, 6, 8, 10, 11, 30)
    title_scope: str = "E"
    department_scope: str = "G"
    org_ref_branch_factor: int = 1_000_000
