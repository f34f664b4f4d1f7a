"""Writers of report files, JSON lines and text extracts."""
