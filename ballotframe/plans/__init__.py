"""The jobs, reports and checks over the landed election tables."""
