"""Writers: rule, edge and node files, network JSON documents and materialized tables."""
