"""DataFrame-to-DataFrame operators of the sync, reply and triage jobs."""
