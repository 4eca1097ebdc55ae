"""Writers: atomic table snapshots, JSON exports and labelled reports."""
