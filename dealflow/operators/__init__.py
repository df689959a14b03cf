"""DataFrame-to-DataFrame operators: reports, calendars, rankings, audits, matching, loads."""
