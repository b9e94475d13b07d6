"""End-to-end jobs and ready-made reports over folders of tables."""
