-- uses: kpi_cards
SELECT * FROM kpi_cards
