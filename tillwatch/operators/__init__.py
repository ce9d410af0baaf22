"""Table operators: parsing, reconciliation, matching and order-log reports."""
