"""Settings shared by the sync, reply and triage jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    """Every knob the jobs read.  Defaults describe one help desk: the `ENG`
    project's `Other` component is fed from the `support` queue."""

    # Scope of the target tracker that the sync and reply jobs work in.
    project: str = "ENG"
    component: str = "Other"
    issue_type: str = "Bug"
    feed: str = "support"
    # A ticket joins an issue whose id range, widened by this band, holds it.
    band: int = 10
    # Name the sync posts as; its own comments are not copied back.
    bot: str = "syncbot"
    system_user: str = "RT_System"
    # Only requesters in this mail domain are answered.
    domain: str = "example.com"
    ticket_url_prefix: str = "https://desk.example.com/Ticket/Display.html?id="
    issue_base_url: str = "https://issues.example.com"
    new_issue_label: str = "new-issue"
    new_comment_label: str = "new-comment"
    default_watchers: tuple[str, ...] = ("helpdesk.lead",)
    # Security level kept while a ticket mentions the keyword.
    security_keyword: str = "CONFIDENTIAL"
    security_target: str | None = None
    comment_limit: int = 32000
    # Workflow lookups: transition and resolution names are matched by substring.
    resolve_transition: str = "Resolve"
    reopen_transition: str = "Reopen Issue"
    # Off: any action mentioning `resolved` resolves, as the sync always has.
    # On: a change away from `resolved` reopens the issue instead.
    reopen: bool = False
    resolve_resolution: str = "Fixed"
    # What a transition leaves on the issue: a comment and, on resolving, fixed custom fields.
    resolve_comment: str = "Resolving ticket."
    reopen_comment: str = "Reopening ticket."
    resolve_fields: tuple[tuple[str, str], ...] = (("customfield_10902", "None"),)
    acted_resolution: str = "Fixed"
    dropped_resolution: str = "Task Dropped"
    origin_field: str = "origin_ticket"
    queue_field: str = "source_queue"
    # Issue whose description is the template of replies.
    template_issue: str = "ENG-1"
    # Suggestions per reply list.
    top_k: int = 5
    stale_days: int = 5
    lookback_days: int = 5
    # A sync run gathers stored tables into a snapshot once so many runs have added to them.
    compact_after: int = 50
    epoch: dt.datetime = field(default=dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))

    @property
    def trigger_labels(self) -> tuple[str, str]:
        return (self.new_issue_label, self.new_comment_label)

    def acted_message(self) -> str:
        return (f"Auto resolving ticket after {self.stale_days} days, as it appears to be acted upon.  "
                "Please reopen if this ticket is still active.")

    def dropped_message(self) -> str:
        return (f"Task dropped due to inactivity after {self.stale_days} days.  "
                "Please reopen if further action is still required.")


DEFAULT = Settings()
