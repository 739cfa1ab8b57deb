"""Column expressions shared by the jobs: text cleaning, dates, numeric guards, hashing."""
