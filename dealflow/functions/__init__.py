"""Column expressions shared by the jobs: measures, dates, text keys, money, load rules."""
