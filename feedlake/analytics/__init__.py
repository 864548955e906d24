"""Reports on protection, competition, applicants and ingredients in the current release."""
