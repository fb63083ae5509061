-- uses: kpi_monthly
SELECT coalesce(sum(sales), 0) AS total_revenue,
       coalesce(sum(profit), 0) AS total_profit,
       total_profit / nullif(total_revenue, 0) AS profit_margin,
       coalesce(sum(orders), 0)::BIGINT AS total_orders,
       total_revenue / nullif(total_orders, 0) AS avg_order_value,
       coalesce(max(sales), 0) AS best_month_revenue
FROM kpi_monthly
