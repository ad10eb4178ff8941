"""Row-count auditing: per-step audit logging and reports on collected logs."""
