"""Writers: CSV for spreadsheets and lake zones, tables, and safe replacement."""
