"""Status and step codes used by the jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Codes:
    """Applicant-tracking system codes. Pass a custom instance to a source to override the defaults."""

    # Openings and their seats.
    active_statuses: tuple[int, ...] = (3, 4, 5)
    approved_status: int = 3
    seat_end_statuses: tuple[int, ...] = (6, 7, 8)
    whole_opening_position: int = 0

    # Applications.
    rejected_status: int = 13
    withdrawn_status: int = 14
    hired_status: int = 15

    # Hiring steps.
    applied_step: int = 701
    qualified_step: int = 702
    offered_step: int = 707
    accepted_step: int = 708
    joined_step: int = 709
    rejected_step: int = 710
    withdrawn_step: int = 711

    # Evaluations that are scheduled or completed.
    started_evaluation_statuses: tuple[int, ...] = (9001, 9002)

    @property
    def decided_statuses(self) -> tuple[int, ...]:
        return self.rejected_status, self.withdrawn_status, self.hired_status

    @property
    def final_steps(self) -> tuple[int, ...]:
        return self.joined_step, self.rejected_step, self.withdrawn_step
