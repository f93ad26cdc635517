"""The cleaning plan and the jobs (one per query) that read tables from a folder."""
