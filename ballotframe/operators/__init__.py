"""Generic DataFrame operators: keep-first, first-per-group, contest statistics, top two, seat allocation."""
