SELECT unnest(['suppliers', 'franchises', 'customers', 'transactions']) AS entity
