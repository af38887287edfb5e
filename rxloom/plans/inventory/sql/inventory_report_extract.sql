-- uses: inventory_report
SELECT row_number() OVER (
           ORDER BY list_position(['Bottles Received', 'Week On Hand', 'Bottles Sold',
                                   'Bottles On Hand', 'Total Week On Hand'], concept),
                    site IS NOT DISTINCT FROM 'Total', site NULLS FIRST
       ) AS line_number,
       concept, site, report_month, value
FROM inventory_report
WHERE report_month = (SELECT max(report_month) FROM inventory_report
                      WHERE report_month <= DATE '2021-06-30')
QUALIFY line_number <= 250000
