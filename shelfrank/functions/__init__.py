"""Row-level column expressions for parsing and weighting values. None of them triggers a shuffle."""
