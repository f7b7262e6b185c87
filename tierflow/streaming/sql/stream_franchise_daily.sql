-- uses: franchise_daily
SELECT franchise_id, sales_date, revenue, transactions, items_sold FROM franchise_daily
