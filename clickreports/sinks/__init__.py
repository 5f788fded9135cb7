"""Writers: pipe-delimited report files and named delimited sink tables."""
