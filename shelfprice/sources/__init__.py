"""Table readers, the observation history store, mart export and page loading."""
