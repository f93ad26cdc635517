"""DataFrame-to-DataFrame operators used by the cleaning plan and the reports."""
